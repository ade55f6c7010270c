WITH files AS (
    SELECT feed, file_name, min(arrived_at) AS arrived_at, count(*) AS line_count, list_sort(list(
        json_array(date, campaign_id, campaign, placement_id, placement, impressions, clicks, reach, cost)::VARCHAR
    )) AS contents
    FROM {feed_lines}
    GROUP BY feed, file_name
)
SELECT
    feed, file_name, arrived_at,
    first(file_name) OVER same AS original_file, first(arrived_at) OVER same AS original_arrived_at, line_count
FROM files
WINDOW same AS (PARTITION BY feed, contents ORDER BY arrived_at, file_name)
QUALIFY file_name <> original_file
