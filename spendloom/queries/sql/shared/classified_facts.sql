-- The stored classified rows of both feeds.
SELECT *, json_array(campaign_id, campaign, placement_id, placement)::VARCHAR AS name
FROM (SELECT 'dcm' AS feed, * FROM dcm_classified UNION ALL BY NAME SELECT 'dsp' AS feed, * FROM dsp_classified)
