WITH hits AS (
    SELECT rule_id, brand_rule, sub_brand_rule, dsp_rule
    FROM {labelled_facts} JOIN {matches_under(classifications)} USING (name)
    WHERE occasion = 'load'
)
SELECT
    rule_id, label_kind, label,
    count(hits.rule_id) AS matched_rows,
    count(*) FILTER (
        rule_id = CASE label_kind WHEN 'brand' THEN brand_rule WHEN 'sub_brand' THEN sub_brand_rule ELSE dsp_rule END
    ) AS won_rows,
    CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM {rule_labels} LEFT JOIN hits USING (rule_id)
GROUP BY rule_id, label_kind, label
