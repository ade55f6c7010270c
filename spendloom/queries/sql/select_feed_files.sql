SELECT
    file_name,
    coalesce(list(worker ORDER BY worker) FILTER (worker IS NOT NULL), []) AS workers,
    CASE count(worker) WHEN 0 THEN 'unclaimed' WHEN 1 THEN 'single' ELSE 'shared' END AS status
FROM landing_files
LEFT JOIN (SELECT 'dcm' AS worker UNION SELECT provider FROM {discover_providers}) ON contains(file_name, worker)
GROUP BY file_name
