-- In Java, unlike here, $ also matches before a line break at the very end.
SELECT
    feed, campaign_id, campaign, placement_id, placement, count(*) AS fact_rows, campaign AS match_text,
    brand, sub_brand, dsp
FROM {labelled_facts}
WHERE regexp_matches(campaign, '[_-]v[0-9]+([_ -]|(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)', 'i')
GROUP BY ALL
