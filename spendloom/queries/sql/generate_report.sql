WITH recomputed AS {aggregate_report}, fresh AS {keyed_report(recomputed)}, kept AS {keyed_report(report)}
SELECT
    fresh.* EXCLUDE (key),
    coalesce(kept.created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM fresh LEFT JOIN kept USING (key)
UNION ALL
SELECT * EXCLUDE (id, key) FROM kept ANTI JOIN fresh USING (key)
