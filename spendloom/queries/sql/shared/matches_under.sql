-- Every stored or delivered name with each of the given rules that matches it, at a load or at a reset.
WITH names AS (
    SELECT name, campaign_id, campaign, placement_id, placement FROM {raw_facts}
    UNION
    SELECT name, campaign_id, campaign, placement_id, placement FROM {valid_lines}
), trials AS (
    SELECT name, occasion, id AS rule_id, pattern, brand, sub_brand, dsp, concat(
        CASE WHEN use_campaign_id AND occasion = 'load' THEN campaign_id END,
        CASE WHEN use_campaign THEN campaign END,
        CASE WHEN use_campaign_id AND occasion = 'reset' THEN campaign_id END,
        CASE WHEN use_placement_id THEN coalesce(placement_id, CASE WHEN occasion = 'load' THEN 0 END) END,
        CASE WHEN use_placement THEN placement END
    ) AS match_text
    FROM names, $input, (VALUES ('load'), ('reset')) AS occasions(occasion)
), hits AS MATERIALIZED (
    SELECT pattern, match_text, try(regexp_matches(match_text, pattern, 'i')) AS hit
    FROM (SELECT DISTINCT pattern, match_text FROM trials)
)
SELECT trials.* FROM trials JOIN hits USING (pattern, match_text) WHERE hit
