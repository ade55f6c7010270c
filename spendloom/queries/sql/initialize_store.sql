WITH stored AS (
    SELECT feed || '_raw' AS table_name, date, updated_at FROM {raw_facts}
    UNION ALL SELECT feed || '_classified', date, updated_at FROM {classified_facts}
    UNION ALL SELECT 'report', date, updated_at FROM report
    UNION ALL SELECT 'classifications', NULL, updated_at FROM classifications
)
SELECT
    table_name, 0::BIGINT AS rows_when_new, count(updated_at) AS row_count, count(DISTINCT date) AS date_count,
    min(date) AS first_date, max(date) AS last_date, max(updated_at) AS last_updated
FROM unnest(['dcm_raw', 'dsp_raw', 'dcm_classified', 'dsp_classified', 'report', 'classifications']) AS t(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
