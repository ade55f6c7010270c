SELECT
    feed, file_name, min(line_no) AS first_line, date, campaign_id, campaign, placement_id, placement,
    count(DISTINCT figures) AS variants, count(*) AS line_count, max(line_no) AS last_line
FROM {valid_lines}
GROUP BY ALL
HAVING variants > 1
