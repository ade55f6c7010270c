SELECT
    feed, date, count(*) AS row_count, count(*) FILTER (updated_at > created_at) AS rewritten_rows,
    min(created_at) AS first_written, max(updated_at) AS last_written
FROM {raw_facts}
GROUP BY feed, date
