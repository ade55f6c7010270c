WITH days AS (
    SELECT
        campaign_id, date, sum(cost) AS cost, sum(impressions) AS impressions,
        1000 * sum(cost) / sum(impressions) AS cpm
    FROM dsp_raw
    WHERE campaign_id <> 0
    GROUP BY campaign_id, date
    HAVING sum(impressions) > 0
), usual AS (
    SELECT campaign_id, median(cpm) AS median_cpm FROM days GROUP BY campaign_id HAVING count(*) >= 7
)
SELECT *, CASE WHEN cpm > 3 * median_cpm THEN 'high' WHEN cpm < median_cpm / 3 THEN 'low' END AS direction
FROM days JOIN usual USING (campaign_id)
WHERE median_cpm > 0 AND direction IS NOT NULL
