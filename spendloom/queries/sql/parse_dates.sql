SELECT feed, cells.date AS date_text, date, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM {typed_lines}
GROUP BY ALL
