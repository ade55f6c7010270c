WITH workers AS (
    SELECT 'dcm' AS worker, 'dcm' AS feed UNION ALL SELECT provider, 'dsp' FROM {discover_providers}
), verdicts AS (
    SELECT
        worker, workers.feed, count(file_name) AS file_count, count(*) FILTER (NOT is_sound) AS unsound_files,
        min(file_name) FILTER (NOT is_sound) AS first_unsound
    FROM workers
    LEFT JOIN {validate_feed_files} AS files ON files.feed = workers.feed AND contains(file_name, worker)
    GROUP BY ALL
), lines AS {valid_lines}
SELECT * EXCLUDE (feed), unsound_files = 0 AS loaded, (
    SELECT count(DISTINCT (date, name))
    FROM lines
    WHERE lines.feed = verdicts.feed AND contains(file_name, worker) AND unsound_files = 0
) AS loaded_keys
FROM verdicts
