WITH edited AS {apply_rule_changes}, pairs AS (
    SELECT
        feed, impressions, cost,
        unnest(['brand', 'sub_brand', 'dsp']) AS label_kind,
        unnest([earlier.brand, earlier.sub_brand, earlier.dsp]) AS old_label,
        unnest([later.brand, later.sub_brand, later.dsp]) AS new_label
    FROM {labelled_facts} AS earlier JOIN {labels_under(edited)} AS later USING (name)
)
SELECT feed, label_kind, old_label, new_label, count(*) AS fact_rows, sum(impressions) AS impressions, sum(cost) AS cost
FROM pairs
WHERE old_label <> new_label
GROUP BY ALL
