SELECT
    fact.id, date, campaign_id, campaign, placement_id, placement,
    fact.brand, fact.sub_brand, fact.dsp, fact.impressions, fact.clicks, fact.reach,
    CASE WHEN count(kept.id) = 0 THEN 'missing' ELSE 'behind' END AS reason,
    CASE
        WHEN bool_or(kept.brand = fact.brand AND kept.sub_brand = fact.sub_brand AND kept.dsp = fact.dsp) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM {labelled_facts} AS fact
LEFT JOIN dcm_classified AS kept USING (date, campaign_id, campaign, placement_id, placement)
WHERE feed = 'dcm'
GROUP BY ALL
HAVING count(*) FILTER (
    kept.impressions = fact.impressions AND kept.clicks = fact.clicks AND kept.reach = fact.reach
) = 0
