-- Each upload's header and data records as lists of unquoted cells.
WITH parsed AS (
    SELECT file_name, [
        [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR record IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
    ] AS records
    FROM csv_uploads
)
SELECT file_name, coalesce(records[1], []) AS header, records[2:] AS records FROM parsed
