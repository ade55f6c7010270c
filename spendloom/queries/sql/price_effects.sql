-- Thirty steps: ten passes over the three kinds of label.
WITH RECURSIVE paid AS (
    SELECT [dsp, brand, sub_brand] AS labels, sum(impressions) AS impressions, sum(cost) AS cost
    FROM dsp_classified
    WHERE dsp_classified.impressions > 0 AND dsp_classified.cost > 0
    GROUP BY ALL
), fits AS (
    SELECT 0 AS step, *, 1000 * sum(cost) OVER () / sum(impressions) OVER () AS base_cpm, [1, 1, 1]::DOUBLE[] AS factors
    FROM paid
    UNION ALL
    SELECT
        step + 1, labels, impressions, cost, base_cpm,
        [factors[kind] * CASE WHEN kind = step % 3 + 1 THEN correction ELSE 1 END FOR kind IN [1, 2, 3]]
    FROM (
        SELECT *, sum(cost) OVER own / sum(impressions / 1000 * base_cpm * list_product(factors)) OVER own AS correction
        FROM fits
        WHERE step < 30
        WINDOW own AS (PARTITION BY labels[step % 3 + 1])
    )
)
SELECT
    ['dsp', 'brand', 'sub_brand'][kind] AS label_kind, labels[kind] AS label,
    max(factors[kind]) AS factor, sum(cost) AS cost, max(base_cpm) AS base_cpm
FROM fits, range(1, 4) AS kinds(kind)
WHERE step = 30
GROUP BY ALL
