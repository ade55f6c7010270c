SELECT
    file_name, date, campaign_id, campaign, brand, sub_brand, dsp,
    sum(impressions) AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost, count(*) AS merged_lines
FROM (SELECT DISTINCT * EXCLUDE (line_no, arrived_at, cells) FROM {valid_lines} WHERE feed = 'dsp')
JOIN {labels_under(classifications)} USING (name)
GROUP BY ALL
