WITH lines AS (SELECT * FROM {sound_lines} WHERE feed = 'dcm')
SELECT
    date, campaign_id, campaign, placement_id, placement, line.impressions, line.clicks, line.reach,
    CASE
        WHEN kept.id IS NULL THEN 'inserted'
        WHEN figures = [kept.impressions, kept.clicks, kept.reach] THEN 'confirmed'
        ELSE 'restated'
    END AS change,
    kept.impressions AS old_impressions, kept.clicks AS old_clicks, kept.reach AS old_reach,
    coalesce(kept.created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM {last_by_name(lines)} AS line
LEFT JOIN dcm_raw AS kept USING (date, campaign_id, campaign, placement_id, placement)
