SELECT
    table_name, date, count(*) AS row_count, sum(impressions) AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(cost) AS cost, max(updated_at) AS last_updated
FROM (
    SELECT feed || '_raw' AS table_name, date, impressions, clicks, cost, updated_at FROM {raw_facts}
    UNION ALL SELECT feed || '_classified', date, impressions, clicks, cost, updated_at FROM {classified_facts}
    UNION ALL SELECT 'report', date, ad_impressions, ad_clicks, dsp_cost, updated_at FROM report
)
GROUP BY ALL
