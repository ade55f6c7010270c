-- One row per rule and label that it gives.
SELECT id AS rule_id, label_kind, label
FROM classifications UNPIVOT (label FOR label_kind IN (brand, sub_brand, dsp))
WHERE label <> ''
