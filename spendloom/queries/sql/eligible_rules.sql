SELECT
    label_kind, row_number() OVER (PARTITION BY label_kind ORDER BY rule_id)::INT AS place, rule_id, label,
    pattern, use_campaign_id, use_campaign, use_placement_id, use_placement
FROM {rule_labels} JOIN classifications ON id = rule_id
