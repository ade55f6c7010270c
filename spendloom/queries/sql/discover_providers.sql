SELECT split_part(file_name, '.', 1) AS provider, count(*) AS file_count, sum(size_bytes)::BIGINT AS size_bytes
FROM landing_files
WHERE NOT contains(file_name, '/') AND file_name NOT ILIKE '%dcm%' AND provider <> ''
GROUP BY provider
