WITH latest AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM dsp_classified
    QUALIFY row_number() OVER (PARTITION BY date, campaign_id, campaign ORDER BY updated_at DESC, id DESC) = 1
)
SELECT
    (4 - bit_count(grouping(month_start, brand, sub_brand, dsp)))::INT AS depth, month_start, brand, sub_brand, dsp,
    sum(impressions) AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost,
    count(DISTINCT nullif(campaign_id, 0)) AS campaign_count,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr,
    1000 * sum(cost) / nullif(sum(impressions), 0) AS cpm,
    sum(cost) / nullif(sum(clicks), 0) AS cpc
FROM latest
GROUP BY ROLLUP (month_start, brand, sub_brand, dsp)
HAVING count(*) > 0
