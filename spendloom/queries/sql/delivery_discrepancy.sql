SELECT
    date, brand, sub_brand, dsp,
    sum(impressions) FILTER (feed = 'dcm') AS ad_impressions,
    (sum(clicks) FILTER (feed = 'dcm'))::BIGINT AS ad_clicks,
    sum(impressions) FILTER (feed = 'dsp') AS dsp_impressions,
    (sum(clicks) FILTER (feed = 'dsp'))::BIGINT AS dsp_clicks,
    sum(cost) AS dsp_cost,
    dsp_impressions / nullif(ad_impressions, 0) AS impression_ratio,
    CASE
        WHEN bool_and(feed = 'dcm') THEN 'ad_only'
        WHEN bool_and(feed = 'dsp') THEN 'dsp_only'
        WHEN 10 * abs(ad_impressions - dsp_impressions) > ad_impressions THEN 'discrepant'
        ELSE 'ok'
    END AS status
FROM {classified_facts}
GROUP BY date, brand, sub_brand, dsp
