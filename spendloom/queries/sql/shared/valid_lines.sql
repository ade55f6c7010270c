-- The valid lines, typed. "name" stands for the fields that rules see, and "figures" for the metrics.
SELECT
    * EXCLUDE (problem),
    json_array(campaign_id, campaign, placement_id, placement)::VARCHAR AS name,
    [impressions, clicks, coalesce(reach, cost)] AS figures
FROM {typed_lines}
WHERE problem IS NULL
