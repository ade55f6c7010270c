WITH names AS (
    SELECT 'dcm_campaign' AS field, campaign AS name, ['brand', 'sub_brand'] AS expected FROM dcm_raw
    UNION ALL
    SELECT 'placement', placement, ['dsp', 'ad_type'] FROM dcm_raw
    UNION ALL
    SELECT 'dsp_campaign', campaign, ['brand', 'sub_brand', 'ad_type'] FROM dsp_raw
), counted AS (
    SELECT *, string_split(lower(trim(name, ' ')), '_') AS pieces, count(*) AS fact_rows FROM names GROUP BY ALL
)
SELECT
    field, name,
    nullif(pieces[list_position(expected, 'brand')], '') AS brand_token,
    nullif(pieces[list_position(expected, 'sub_brand')], '') AS sub_brand_token,
    nullif(pieces[list_position(expected, 'dsp')], '') AS dsp_token,
    nullif(pieces[list_position(expected, 'ad_type')], '') AS ad_type_token,
    CASE
        WHEN list_count([brand_token, sub_brand_token, dsp_token, ad_type_token]) < len(expected) THEN 'incomplete'
        WHEN len(pieces) > len(expected) THEN 'extended'
        ELSE 'exact'
    END AS status,
    fact_rows
FROM counted
