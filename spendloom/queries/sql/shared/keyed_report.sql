-- Report rows with their key as one value, in which null equals null.
SELECT
    *,
    json_array(date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp, dsp_campaign_id, dsp_campaign)::VARCHAR AS key
FROM $input
