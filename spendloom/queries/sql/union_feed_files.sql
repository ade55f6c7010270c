WITH lines AS (
    SELECT *, count(DISTINCT file_name) OVER (PARTITION BY date, name) AS file_count
    FROM {sound_lines}
    WHERE feed = 'dsp'
)
SELECT date, campaign_id, campaign, impressions, clicks, cost, file_name, file_count FROM {last_by_name(lines)}
