SELECT feed, id AS fact_id, rule_id, match_text
FROM {raw_facts} JOIN {matches_under(classifications)} USING (name)
WHERE occasion = 'reset'
