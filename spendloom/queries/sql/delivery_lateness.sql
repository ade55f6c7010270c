WITH keys AS (
    SELECT
        feed, date,
        (make_timestamp(epoch_us(min(arrived_at)))::DATE - date)::INT AS lag,
        count(DISTINCT figures) AS variants,
        max(arrived_at) AS last_arrival
    FROM {valid_lines}
    GROUP BY feed, date, name
)
SELECT
    feed, date, count(*) AS key_count, count(*) FILTER (variants > 1) AS restated_keys,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag, max(last_arrival) AS last_arrival
FROM keys
GROUP BY feed, date
