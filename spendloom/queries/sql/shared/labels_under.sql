-- Every stored or delivered name with its first-match labels and its greatest labels under the given rules.
WITH chosen AS (
    SELECT
        name,
        min((rule_id, brand)) FILTER (occasion = 'load' AND brand <> '') AS first_brand,
        min((rule_id, sub_brand)) FILTER (occasion = 'load' AND sub_brand <> '') AS first_sub_brand,
        min((rule_id, dsp)) FILTER (occasion = 'load' AND dsp <> '') AS first_dsp,
        coalesce(max(brand) FILTER (occasion = 'reset'), 'unidentified brand') AS greatest_brand,
        coalesce(max(sub_brand) FILTER (occasion = 'reset'), 'unidentified sub brand') AS greatest_sub_brand,
        coalesce(max(dsp) FILTER (occasion = 'reset'), 'unidentified dsp') AS greatest_dsp
    FROM (SELECT name FROM {raw_facts} UNION SELECT name FROM {valid_lines})
    LEFT JOIN {matches_under($input)} USING (name)
    GROUP BY name
)
SELECT
    name,
    coalesce(first_brand[2], 'unidentified brand') AS brand,
    coalesce(first_sub_brand[2], 'unidentified subbrand') AS sub_brand,
    coalesce(first_dsp[2], 'unidentified dsp') AS dsp,
    first_brand[1] AS brand_rule, first_sub_brand[1] AS sub_brand_rule, first_dsp[1] AS dsp_rule,
    greatest_brand, greatest_sub_brand, greatest_dsp
FROM chosen
