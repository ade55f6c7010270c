WITH claims AS (
    SELECT name, rule_id, label_kind, label
    FROM {matches_under(classifications)} JOIN {rule_labels} USING (rule_id)
    WHERE occasion = 'load'
)
SELECT
    label_kind, earlier.rule_id AS earlier_rule, later.rule_id AS later_rule,
    earlier.label AS earlier_label, later.label AS later_label, count(*) AS fact_rows, sum(impressions) AS impressions
FROM claims AS earlier JOIN claims AS later USING (name, label_kind) JOIN {raw_facts} USING (name)
WHERE earlier.rule_id < later.rule_id AND earlier.label <> later.label
GROUP BY ALL
