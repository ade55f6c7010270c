WITH calendar AS (
    SELECT brand, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM dsp_classified
    GROUP BY brand
)
SELECT
    brand, day AS date,
    coalesce(sum(fact.cost) FILTER (fact.date = day), 0) AS cost,
    coalesce(sum(fact.cost) FILTER (fact.date BETWEEN day - 6 AND day), 0) AS cost_7d,
    coalesce(sum(fact.cost) FILTER (fact.date BETWEEN day - 27 AND day), 0) AS cost_28d,
    coalesce(sum(fact.cost) FILTER (fact.date BETWEEN date_trunc('month', day) AND day), 0) AS cost_month_to_date
FROM calendar JOIN dsp_classified AS fact USING (brand)
GROUP BY brand, day
