WITH totals AS (
    SELECT
        campaign_id, placement_id, first(placement ORDER BY date DESC, placement) AS placement,
        sum(impressions) AS impressions, sum(clicks)::BIGINT AS clicks, sum(clicks) / sum(impressions) AS ctr
    FROM dcm_raw
    WHERE campaign_id <> 0 AND placement_id <> 0
    GROUP BY campaign_id, placement_id
)
SELECT
    campaign_id,
    (row_number() OVER (PARTITION BY campaign_id ORDER BY ctr DESC, placement_id))::INT AS place,
    * EXCLUDE (campaign_id)
FROM totals
WHERE impressions >= 10000
QUALIFY place <= 3
