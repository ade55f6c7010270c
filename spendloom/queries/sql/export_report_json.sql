SELECT * EXCLUDE (id) REPLACE (
    strftime(date, '%Y-%m-%dT00:00:00') AS date,
    strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S') AS created_at,
    strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S') AS updated_at
)
FROM report
WHERE report.date BETWEEN DATE '2026-01-15' AND DATE '2026-03-15'
