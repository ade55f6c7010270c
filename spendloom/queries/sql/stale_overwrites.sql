WITH lines AS {sound_lines}, latest AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY feed, date, name ORDER BY arrived_at DESC, file_name DESC) = 1
)
SELECT
    feed, loaded.file_name AS loaded_file, latest.file_name AS latest_file, count(*) AS key_count,
    sum(loaded.impressions) AS loaded_impressions, sum(latest.impressions) AS latest_impressions
FROM {last_by_name(lines)} AS loaded JOIN latest USING (feed, date, name)
WHERE loaded.figures <> latest.figures
GROUP BY ALL
