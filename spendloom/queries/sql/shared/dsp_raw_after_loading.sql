-- The platforms' raw table after a load of the given sound lines.
WITH loaded AS {last_by_name($input)}
SELECT
    date, campaign_id, campaign, loaded.impressions, loaded.clicks, loaded.cost,
    coalesce(created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM loaded LEFT JOIN dsp_raw USING (date, campaign_id, campaign)
UNION ALL
SELECT * EXCLUDE (id) FROM dsp_raw ANTI JOIN loaded USING (date, campaign_id, campaign)
