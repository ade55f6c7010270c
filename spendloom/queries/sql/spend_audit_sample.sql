WITH numbered AS (
    SELECT *, sum(units) OVER (ORDER BY date, id) AS last_unit, sum(units) OVER () AS total
    FROM (SELECT *, floor(cost * 10000 + 0.5)::HUGEINT AS units FROM dsp_classified)
    WHERE units > 0
)
SELECT id, date, campaign_id, campaign, brand, sub_brand, dsp, cost, count(*)::INT AS draws
FROM numbered, range(1, 201) AS picks(k)
WHERE ((2 * k - 1) * total + 399) // 400 BETWEEN last_unit - units + 1 AND last_unit
GROUP BY ALL
