SELECT
    CASE WHEN EXISTS (SELECT * FROM report) THEN 'success' ELSE 'fail' END AS status,
    (SELECT max(updated_at) FROM report) AS last_update,
    count(*) FILTER (feed = 'dcm') AS newer_dcm_rows,
    count(*) FILTER (feed = 'dsp') AS newer_dsp_rows,
    count(DISTINCT date) AS dates_behind
FROM {classified_facts}
WHERE coalesce(updated_at > (SELECT max(updated_at) FROM report), true)
