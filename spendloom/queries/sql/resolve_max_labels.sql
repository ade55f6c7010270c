SELECT
    feed, campaign_id, campaign, placement_id, placement, count(DISTINCT id) AS fact_rows,
    max(brand) AS brand, max(sub_brand) AS sub_brand, max(dsp) AS dsp
FROM {raw_facts}
LEFT JOIN (SELECT * FROM {matches_under(classifications)} WHERE occasion = 'reset') USING (name)
GROUP BY ALL
