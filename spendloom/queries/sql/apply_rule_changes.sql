-- The state after each change is the whole rule table as a list, with the greatest id held so far.
WITH RECURSIVE changes AS (
    SELECT
        row_number() OVER (ORDER BY change_id) AS step, change_type, rule_id, pattern, changed_at,
        struct_pack(
            brand, sub_brand, dsp,
            use_campaign_id := use_campaign_id IS TRUE, use_campaign := use_campaign IS TRUE,
            use_placement_id := use_placement_id IS TRUE, use_placement := use_placement IS TRUE
        ) AS form,
        coalesce(regexp_matches(pattern, '[^\s\pZ]') AND length(pattern) <= 256, false)
            AND greatest(0, length(brand), length(sub_brand), length(dsp)) <= 25 AS is_complete
    FROM rule_changes
), states AS (
    SELECT 0::BIGINT AS step, coalesce(max(id), 0) AS greatest_id, coalesce(list(struct_pack(
        id, pattern,
        form := struct_pack(brand, sub_brand, dsp, use_campaign_id, use_campaign, use_placement_id, use_placement),
        created_at, updated_at
    )), []) AS rules
    FROM classifications
    UNION ALL
    SELECT step, greatest(greatest_id, list_max([rule.id FOR rule IN next_rules])), next_rules
    FROM (
        SELECT step, greatest_id, CASE
            WHEN change_type = 'delete' THEN others
            WHEN is_complete AND result.id IS NOT NULL AND len([
                rule FOR rule IN others IF to_json((rule.pattern, rule.form)) = to_json((result.pattern, result.form))
            ]) = 0 THEN list_append(others, result)
            ELSE rules
        END AS next_rules
        FROM (
            SELECT
                changes.step, greatest_id, rules, change_type, is_complete,
                [rule FOR rule IN rules IF change_type = 'add' OR rule.id IS DISTINCT FROM rule_id] AS others,
                CASE change_type
                    WHEN 'add' THEN struct_pack(
                        id := greatest_id + 1, pattern, form, created_at := changed_at, updated_at := changed_at
                    )
                    WHEN 'edit' THEN [
                        struct_pack(
                            id := rule.id, pattern := rule.pattern, form := changes.form,
                            created_at := rule.created_at, updated_at := changed_at
                        )
                        FOR rule IN rules IF rule.id = rule_id
                    ][1]
                END AS result
            FROM states JOIN changes ON changes.step = states.step + 1
        )
    )
)
SELECT unnest(rules, recursive := true) FROM states WHERE step = (SELECT count(*) FROM changes)
