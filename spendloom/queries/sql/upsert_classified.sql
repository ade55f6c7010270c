WITH lines AS (SELECT * FROM {sound_lines} JOIN {labels_under(classifications)} USING (name) WHERE feed = 'dsp')
SELECT
    date, campaign_id, campaign, brand, sub_brand, dsp, line.impressions, line.clicks, line.cost,
    CASE
        WHEN kept.id IS NULL THEN 'inserted'
        WHEN figures = [kept.impressions, kept.clicks, kept.cost] THEN 'confirmed'
        ELSE 'restated'
    END AS change,
    kept.impressions AS old_impressions, kept.clicks AS old_clicks, kept.cost AS old_cost,
    coalesce(kept.created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM {last_by_name(lines)} AS line
LEFT JOIN dsp_classified AS kept USING (date, campaign_id, campaign, brand, sub_brand, dsp)
