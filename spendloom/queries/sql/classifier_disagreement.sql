WITH pairs AS (
    SELECT
        feed, campaign_id, impressions,
        unnest(['brand', 'sub_brand', 'dsp']) AS label_kind,
        unnest([brand, sub_brand, dsp]) AS first_label,
        unnest([greatest_brand, greatest_sub_brand, greatest_dsp]) AS greatest_label
    FROM {labelled_facts}
)
SELECT
    feed, label_kind, first_label, greatest_label,
    count(*) AS fact_rows, count(DISTINCT campaign_id) AS campaign_count, sum(impressions) AS impressions
FROM pairs
WHERE first_label <> greatest_label
GROUP BY ALL
