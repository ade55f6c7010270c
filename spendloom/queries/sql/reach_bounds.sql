SELECT
    date, campaign_id, count(*) AS placement_rows, sum(impressions) AS impressions,
    max(reach) AS reach_low, sum(reach) AS reach_high,
    CASE WHEN sum(reach) > 0 THEN sum(impressions) / sum(reach) END AS frequency_low,
    CASE WHEN max(reach) > 0 THEN sum(impressions) / max(reach) END AS frequency_high
FROM dcm_raw
WHERE campaign_id <> 0
GROUP BY date, campaign_id
