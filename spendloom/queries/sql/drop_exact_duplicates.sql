SELECT
    file_name, min(line_no) AS line_no,
    date, campaign_id, campaign, placement_id, placement, impressions, clicks, reach,
    count(*) AS copies
FROM {valid_lines}
WHERE feed = 'dcm'
GROUP BY ALL
