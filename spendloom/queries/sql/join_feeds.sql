SELECT *
FROM (
    SELECT
        date, brand, sub_brand, dsp, campaign_id AS ad_campaign_id, campaign AS ad_campaign,
        sum(impressions) AS ad_impressions, sum(clicks)::BIGINT AS ad_clicks, sum(reach) AS ad_reach,
        count(*) AS ad_rows
    FROM dcm_classified
    GROUP BY ALL
) LEFT JOIN (
    SELECT
        date, brand, sub_brand, dsp, campaign_id AS dsp_campaign_id, campaign AS dsp_campaign,
        sum(impressions) AS dsp_impressions, sum(clicks)::BIGINT AS dsp_clicks, sum(cost) AS dsp_cost,
        count(*) AS dsp_rows
    FROM dsp_classified
    GROUP BY ALL
) USING (date, brand, sub_brand, dsp)
