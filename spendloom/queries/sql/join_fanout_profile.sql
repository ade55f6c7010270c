SELECT
    date, brand, sub_brand, dsp,
    count(*) FILTER (feed = 'dcm') AS ad_rows,
    count(*) FILTER (feed = 'dsp') AS dsp_rows,
    ad_rows * dsp_rows AS pair_count,
    count(DISTINCT (campaign_id, campaign)) FILTER (feed = 'dcm')
        * greatest(count(DISTINCT (campaign_id, campaign)) FILTER (feed = 'dsp'), 1) AS report_rows,
    coalesce(sum(cost), 0) AS true_cost,
    true_cost * ad_rows AS reported_cost
FROM {classified_facts}
GROUP BY date, brand, sub_brand, dsp
HAVING ad_rows > 0
