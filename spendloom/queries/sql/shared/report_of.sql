-- The report of labelled facts of both feeds, by its definition: pair the rows first, then sum.
SELECT
    date, brand, sub_brand, ad.campaign_id AS ad_campaign_id, ad.campaign AS ad_campaign,
    dsp, platform.campaign_id AS dsp_campaign_id, platform.campaign AS dsp_campaign,
    sum(ad.impressions) AS ad_impressions, sum(ad.clicks)::BIGINT AS ad_clicks, sum(ad.reach) AS ad_reach,
    sum(platform.impressions) AS dsp_impressions, sum(platform.clicks)::BIGINT AS dsp_clicks,
    sum(platform.cost) AS dsp_cost
FROM (SELECT * FROM $input WHERE feed = 'dcm') AS ad
LEFT JOIN (SELECT * FROM $input WHERE feed = 'dsp') AS platform USING (date, brand, sub_brand, dsp)
GROUP BY ALL
