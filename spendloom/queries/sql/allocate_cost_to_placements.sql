SELECT
    id, date, campaign_id, placement_id, impressions,
    CASE
        WHEN sum(impressions) OVER peers > 0 THEN impressions / sum(impressions) OVER peers
        ELSE 1 / count(*) OVER peers
    END AS share,
    share * cost AS allocated_cost
FROM dcm_classified
LEFT JOIN (
    SELECT date, brand, sub_brand, dsp, sum(cost) AS cost FROM dsp_classified GROUP BY ALL
) USING (date, brand, sub_brand, dsp)
WINDOW peers AS (PARTITION BY date, brand, sub_brand, dsp)
