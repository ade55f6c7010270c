WITH keys AS (
    SELECT
        feed, file_name, problem IS NULL AS is_valid,
        count(*) AS lines,
        count(DISTINCT (impressions, clicks, reach, cost)) AS variants,
        count(*) FILTER (list_bool_or([
            coalesce(trim(cell, ' '), '') IN ('', 'NA', 'N/A', 'NaN', 'null')
            FOR cell IN [cells.campaign_id, cells.impressions, cells.clicks]
                || CASE WHEN feed = 'dcm' THEN [cells.placement_id, cells.reach] ELSE [cells.cost] END
        ])) AS zero_filled
    FROM {typed_lines}
    GROUP BY feed, file_name, is_valid, date, campaign_id, campaign, placement_id, placement
)
SELECT
    feed, file_name,
    sum(lines)::BIGINT AS line_count,
    coalesce(sum(lines) FILTER (NOT is_valid), 0)::BIGINT AS invalid_lines,
    coalesce(sum(zero_filled) FILTER (is_valid), 0)::BIGINT AS zero_filled_lines,
    coalesce(sum(lines - variants) FILTER (is_valid), 0)::BIGINT AS repeated_lines,
    count(*) FILTER (is_valid AND variants > 1) AS conflicting_keys,
    bool_and(is_valid AND variants = 1) AS is_sound
FROM keys
GROUP BY feed, file_name
