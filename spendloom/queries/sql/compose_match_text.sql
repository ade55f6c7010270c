WITH names AS (
    SELECT feed, campaign_id, campaign, placement_id, placement, count(*) AS fact_rows FROM {raw_facts} GROUP BY ALL
), flags AS (
    SELECT DISTINCT use_campaign_id, use_campaign, use_placement_id, use_placement FROM classifications
)
SELECT
    names.*,
    array_to_string(list_where(
        ['campaign_id', 'campaign', 'placement_id', 'placement'],
        [use_campaign_id, use_campaign, use_placement_id, use_placement]
    ), '+') AS fields,
    concat(
        CASE WHEN use_campaign_id THEN campaign_id END, CASE WHEN use_campaign THEN campaign END,
        CASE WHEN use_placement_id THEN coalesce(placement_id, 0) END, CASE WHEN use_placement THEN placement END
    ) AS load_text,
    concat(
        CASE WHEN use_campaign THEN campaign END, CASE WHEN use_campaign_id THEN campaign_id END,
        CASE WHEN use_placement_id THEN placement_id END, CASE WHEN use_placement THEN placement END
    ) AS reset_text
FROM names, flags
WHERE load_text <> reset_text
