WITH campaigns AS (
    SELECT
        date, brand, sub_brand, dsp, campaign_id AS ad_campaign_id, campaign AS ad_campaign,
        sum(impressions) AS ad_impressions, sum(clicks)::BIGINT AS ad_clicks, sum(reach) AS ad_reach
    FROM dcm_classified
    GROUP BY ALL
), portions AS (
    SELECT *, CASE
        WHEN sum(ad_impressions) OVER peers > 0 THEN ad_impressions / sum(ad_impressions) OVER peers
        ELSE 1 / count(*) OVER peers
    END AS portion
    FROM campaigns
    WINDOW peers AS (PARTITION BY date, brand, sub_brand, dsp)
), bought AS (
    SELECT date, brand, sub_brand, dsp, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
    FROM dsp_classified
    GROUP BY ALL
)
SELECT
    date, brand, sub_brand, dsp, ad_campaign_id, ad_campaign, ad_impressions, ad_clicks, ad_reach,
    impressions * coalesce(portion, 1) AS dsp_impressions,
    clicks * coalesce(portion, 1) AS dsp_clicks,
    cost * coalesce(portion, 1) AS dsp_cost
FROM portions FULL JOIN bought USING (date, brand, sub_brand, dsp)
