SELECT
    label_kind, label,
    first(label) OVER (
        PARTITION BY label_kind, lower(replace(label, ' ', '')) ORDER BY count(*) DESC, label
    ) AS usual_label,
    count(*) AS fact_rows
FROM {classified_facts} UNPIVOT (label FOR label_kind IN (brand, sub_brand, dsp))
GROUP BY label_kind, label
QUALIFY label <> usual_label
