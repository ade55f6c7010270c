-- The stored report with each row's place in the order of the report key.
SELECT *, row_number() OVER (
    ORDER BY date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp,
        dsp_campaign_id NULLS FIRST, dsp_campaign NULLS FIRST, id
) AS key_place
FROM report
