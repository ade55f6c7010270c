SELECT request, report.* EXCLUDE (created_at, updated_at)
FROM report, (VALUES
    ('both', '2026-02-01', '2026-02-14'),
    ('from', '2026-03-18', NULL),
    ('until', '', '2026-1-7'),
    ('neither', NULL, NULL),
    ('malformed', '2026-02-30', '2026-01-10'),
    ('reversed', '2026-03-01', '2026-02-01')
) AS requests(request, start_text, end_text)
WHERE date BETWEEN coalesce(try_cast(start_text AS DATE), date) AND coalesce(try_cast(end_text AS DATE), date)
