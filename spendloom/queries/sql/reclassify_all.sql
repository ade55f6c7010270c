WITH facts AS (
    SELECT * REPLACE (greatest_brand AS brand, greatest_sub_brand AS sub_brand, greatest_dsp AS dsp)
    FROM {labelled_facts}
)
SELECT *, TIMESTAMPTZ '2026-08-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM {report_of(facts)}
