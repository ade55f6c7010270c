-- The visit itself: each step holds the rules removed so far and tries to remove one more.
WITH RECURSIVE visits AS (
    SELECT id AS rule_id, row_number() OVER (ORDER BY id DESC) AS step FROM classifications
), names AS MATERIALIZED (
    SELECT fact_rows, labels, list(struct_pack(rule_id, gives := [brand, sub_brand, dsp]) ORDER BY rule_id) AS hits
    FROM (SELECT name, [brand, sub_brand, dsp] AS labels, count(*) AS fact_rows FROM {labelled_facts} GROUP BY ALL)
    JOIN {matches_under(classifications)} USING (name)
    WHERE occasion = 'load'
    GROUP BY name, fact_rows, labels
), states AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS changed_rows, []::BIGINT[] AS removed
    UNION ALL
    SELECT step, changed_rows, CASE WHEN changed_rows = 0 THEN trial ELSE removed END
    FROM (
        SELECT step, removed, trial, coalesce(sum(fact_rows) FILTER (labels <> [
            coalesce(
                [hit.gives[kind] FOR hit IN hits IF hit.gives[kind] <> '' AND NOT list_contains(trial, hit.rule_id)][1],
                ['unidentified brand', 'unidentified subbrand', 'unidentified dsp'][kind]
            )
            FOR kind IN [1, 2, 3]
        ]), 0)::BIGINT AS changed_rows
        FROM (
            SELECT visits.step, removed, list_append(removed, rule_id) AS trial
            FROM states JOIN visits ON visits.step = states.step + 1
        )
        LEFT JOIN names ON true
        GROUP BY step, removed, trial
    )
)
SELECT rule_id, changed_rows > 0 AS kept, changed_rows FROM visits JOIN states USING (step)
