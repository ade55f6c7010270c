-- The delivered lines of both feeds, cells as text.
SELECT 'dcm' AS feed, * FROM dcm_feed
UNION ALL BY NAME
SELECT 'dsp' AS feed, * FROM dsp_feed
