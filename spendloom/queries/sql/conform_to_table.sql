WITH stored AS (
    SELECT 'dcm_raw' AS table_name, to_json(t) AS cells FROM dcm_raw AS t
    UNION ALL SELECT 'dsp_raw', to_json(t) FROM dsp_raw AS t
    UNION ALL SELECT 'dcm_classified', to_json(t) FROM dcm_classified AS t
    UNION ALL SELECT 'dsp_classified', to_json(t) FROM dsp_classified AS t
    UNION ALL SELECT 'report', to_json(t) FROM report AS t
    UNION ALL SELECT 'classifications', to_json(t) FROM classifications AS t
), declared(table_name, key, required, optional) AS (
    VALUES
        ('dcm_raw', 'date, campaign_id, campaign, placement_id, placement', 'impressions, clicks, reach', ''),
        ('dsp_raw', 'date, campaign_id, campaign', 'impressions, clicks, cost', ''),
        (
            'dcm_classified', 'date, campaign_id, campaign, placement_id, placement, brand, sub_brand, dsp',
            'impressions, clicks, reach', ''
        ),
        ('dsp_classified', 'date, campaign_id, campaign, brand, sub_brand, dsp', 'impressions, clicks, cost', ''),
        (
            'report', 'date, brand, sub_brand, ad_campaign_id, ad_campaign, dsp, dsp_campaign_id, dsp_campaign',
            'ad_impressions, ad_clicks, ad_reach', 'dsp_campaign_id, dsp_campaign'
        ),
        (
            'classifications', 'id',
            'use_campaign_id, use_campaign, use_placement_id, use_placement', 'pattern, brand, sub_brand, dsp'
        )
), columns AS (
    SELECT DISTINCT table_name, name, list_contains(string_split(optional, ', '), name) AS is_optional, CASE
        WHEN name IN ('campaign', 'placement', 'ad_campaign', 'dsp_campaign') THEN 75
        WHEN name IN ('brand', 'sub_brand', 'dsp') THEN 25
        WHEN name = 'pattern' THEN 256
    END AS longest
    FROM declared,
        unnest(string_split(concat_ws(', ', key, required, optional, 'created_at, updated_at'), ', ')) AS t(name)
)
SELECT
    table_name, 'required' AS constraint_kind, name AS column_names, count(cells) - count(cells ->> name) AS broken_rows
FROM (SELECT * FROM columns WHERE NOT is_optional) LEFT JOIN stored USING (table_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'max_length', name, count(*) FILTER (length(cells ->> name) > longest)
FROM (SELECT * FROM columns WHERE longest IS NOT NULL) LEFT JOIN stored USING (table_name)
GROUP BY ALL
UNION ALL
SELECT
    table_name, 'unique', key,
    count(cells) - count(DISTINCT [cells ->> name FOR name IN string_split(key, ', ')]) FILTER (cells IS NOT NULL)
FROM declared LEFT JOIN stored USING (table_name)
GROUP BY table_name, key
