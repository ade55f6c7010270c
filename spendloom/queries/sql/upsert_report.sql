WITH recomputed AS {aggregate_report}
SELECT
    fresh.* EXCLUDE (key),
    CASE
        WHEN kept.id IS NULL THEN 'inserted'
        WHEN list_bool_or([
            (pair[1] IS NULL) <> (pair[2] IS NULL)
                OR abs(pair[1] - pair[2]) > 1e-9 * greatest(abs(pair[1]), abs(pair[2]))
            FOR pair IN [
                [fresh.ad_impressions, kept.ad_impressions], [fresh.dsp_impressions, kept.dsp_impressions],
                [fresh.ad_clicks, kept.ad_clicks], [fresh.dsp_clicks, kept.dsp_clicks],
                [fresh.ad_reach, kept.ad_reach], [fresh.dsp_cost, kept.dsp_cost]
            ]
        ]) THEN 'restated'
        ELSE 'confirmed'
    END AS change,
    kept.ad_impressions AS old_ad_impressions, kept.ad_clicks AS old_ad_clicks, kept.ad_reach AS old_ad_reach,
    kept.dsp_impressions AS old_dsp_impressions, kept.dsp_clicks AS old_dsp_clicks, kept.dsp_cost AS old_dsp_cost,
    coalesce(kept.created_at, TIMESTAMPTZ '2026-08-01 00:00:00+00') AS created_at,
    TIMESTAMPTZ '2026-08-01 00:00:00+00' AS updated_at
FROM {keyed_report(recomputed)} AS fresh LEFT JOIN {keyed_report(report)} AS kept USING (key)
