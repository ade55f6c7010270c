WITH facts AS (
    SELECT * REPLACE (
        lower(rtrim(brand, ' ')) AS brand, lower(rtrim(sub_brand, ' ')) AS sub_brand,
        lower(rtrim(dsp, ' ')) AS dsp, lower(rtrim(campaign, ' ')) AS campaign
    )
    FROM {classified_facts}
)
SELECT * REPLACE (
    coalesce(dsp_campaign_id, 0) AS dsp_campaign_id, coalesce(dsp_campaign, '') AS dsp_campaign,
    coalesce(dsp_impressions, 0) AS dsp_impressions, coalesce(dsp_clicks, 0) AS dsp_clicks,
    coalesce(dsp_cost, 0) AS dsp_cost
)
FROM {report_of(facts)}
