SELECT
    date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp, dsp_campaign_id, dsp_campaign,
    ad_impressions, ad_clicks, ad_reach, dsp_impressions, dsp_clicks, dsp_cost
FROM {join_feeds}
