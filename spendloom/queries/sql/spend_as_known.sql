WITH keys AS (
    SELECT
        date,
        first(cost ORDER BY arrived_at, file_name) AS at_first,
        last(cost ORDER BY arrived_at, file_name)
            FILTER (arrived_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00') AS at_close,
        last(cost ORDER BY arrived_at, file_name) AS at_last
    FROM {sound_lines}
    WHERE feed = 'dsp'
    GROUP BY date, name
)
SELECT
    date,
    coalesce(sum(at_close), 0) AS known_cost,
    sum(at_last - coalesce(at_close, at_first)) AS restated_cost,
    coalesce(sum(at_first) FILTER (at_close IS NULL), 0) AS late_cost,
    sum(at_last) AS latest_cost
FROM keys
GROUP BY date
