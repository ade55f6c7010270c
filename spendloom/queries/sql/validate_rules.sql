WITH entries AS (
    SELECT *, json_array(
        pattern, brand, sub_brand, dsp,
        use_campaign_id IS TRUE, use_campaign IS TRUE, use_placement_id IS TRUE, use_placement IS TRUE
    )::VARCHAR AS definition
    FROM (
        SELECT 'stored' AS origin, id AS entry_id, * FROM classifications
        UNION ALL BY NAME
        SELECT 'change' AS origin, change_id AS entry_id, * FROM rule_changes WHERE change_type IN ('add', 'edit')
    )
)
SELECT origin, entry_id, 'no_pattern' AS problem FROM entries
WHERE NOT regexp_matches(coalesce(pattern, ''), '[^\s\pZ]')
UNION
SELECT origin, entry_id, 'pattern_too_long' FROM entries
WHERE length(pattern) > 256
UNION
SELECT origin, entry_id, 'bad_syntax' FROM entries
WHERE pattern IS NOT NULL AND try(regexp_matches('', pattern)) IS NULL
UNION
SELECT origin, entry_id, 'label_too_long' FROM entries
WHERE greatest(length(brand), length(sub_brand), length(dsp)) > 25
UNION
SELECT entry.origin, entry.entry_id, 'duplicate'
FROM entries AS entry JOIN entries AS rule USING (definition)
WHERE rule.origin = 'stored' AND CASE
    WHEN entry.origin = 'stored' THEN rule.id < entry.id
    ELSE entry.change_type = 'add' OR rule.id IS DISTINCT FROM entry.rule_id
END
