SELECT * EXCLUDE (created_at, updated_at)
FROM report
WHERE list_bool_and([
    contains(lower(concat_ws(
        ' ', date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp, dsp_campaign_id, dsp_campaign,
        ad_impressions, ad_clicks, ad_reach, dsp_impressions, dsp_clicks, dsp_cost
    )), word)
    FOR word IN ['zorvex', 'vid', '2026-02']
])
