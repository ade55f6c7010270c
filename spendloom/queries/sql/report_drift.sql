WITH sides AS (
    SELECT true AS is_stored, * FROM report
    UNION ALL BY NAME
    SELECT false AS is_stored, * FROM {aggregate_report}
), compared AS (
    SELECT
        date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp, dsp_campaign_id, dsp_campaign,
        any_value(figures) FILTER (is_stored) AS kept,
        any_value(figures) FILTER (NOT is_stored) AS fresh
    FROM (SELECT *, [ad_impressions, ad_clicks, ad_reach, dsp_impressions, dsp_clicks, dsp_cost] AS figures FROM sides)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (kept, fresh),
    CASE
        WHEN kept IS NULL THEN 'missing'
        WHEN fresh IS NULL THEN 'obsolete'
        WHEN list_bool_or([
            (kept[i] IS NULL) <> (fresh[i] IS NULL)
                OR abs(kept[i] - fresh[i]) > 1e-6 * greatest(abs(kept[i]), abs(fresh[i]))
            FOR i IN range(1, 7)
        ]) THEN 'changed'
    END AS status,
    kept[1] AS stored_impressions, fresh[1] AS fresh_impressions, kept[6] AS stored_cost, fresh[6] AS fresh_cost
FROM compared
WHERE status IS NOT NULL
