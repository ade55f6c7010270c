WITH touched AS (
    SELECT date FROM {classified_facts} WHERE coalesce(updated_at > (SELECT max(updated_at) FROM report), true)
), recomputed AS (
    SELECT * FROM {aggregate_report} SEMI JOIN touched USING (date)
)
SELECT
    fresh.* EXCLUDE (key),
    coalesce(kept.created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM {keyed_report(recomputed)} AS fresh LEFT JOIN {keyed_report(report)} AS kept USING (key)
UNION ALL
SELECT * EXCLUDE (id) FROM report ANTI JOIN touched USING (date)
