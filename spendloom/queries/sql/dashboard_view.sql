WITH in_range AS (
    SELECT * FROM {report_in_key_order} WHERE date BETWEEN DATE '2026-01-10' AND DATE '2026-03-20'
)
SELECT
    row_number() OVER (ORDER BY dsp_cost DESC NULLS LAST, key_place) AS row_no,
    * EXCLUDE (id, created_at, updated_at, key_place),
    (SELECT count(*) FROM in_range) AS rows_in_range,
    count(*) OVER () AS rows_found,
    (SELECT max(updated_at) FROM report) AS last_update
FROM in_range
WHERE concat_ws(' ', brand, sub_brand, ad_campaign, dsp, dsp_campaign) ILIKE '%zorvex%'
QUALIFY row_no BETWEEN 11 AND 20
