WITH files AS (
    SELECT *, CASE WHEN file_name ILIKE '%dcm%' THEN 'dcm' ELSE 'dsp' END AS feed, string_split(CASE feed
        WHEN 'dcm' THEN 'date,campaign_id,campaign,placement_id,placement,impressions,clicks,reach'
        ELSE 'date,campaign_id,campaign,impressions,clicks,cost'
    END, ',') AS expected
    FROM {parsed_uploads}
), located AS (
    SELECT *, [list_position(header, name) FOR name IN expected IF list_contains(header, name)] AS places FROM files
)
SELECT
    file_name, feed,
    [name FOR name IN expected IF NOT list_contains(header, name)] AS missing_columns,
    [name FOR name IN header IF NOT list_contains(expected, name)] AS extra_columns,
    places <> list_sort(places) AS reordered,
    len(records) AS record_count,
    len([record FOR record IN records IF len(record) <> len(header)]) AS ragged_records
FROM located
