SELECT feed, file_name, column_name, count(*) AS line_count, min(line_no) AS first_line
FROM {quarantine_bad_cells}
WHERE problem = 'missing'
GROUP BY ALL
