WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, brand, dsp, round(sum(cost), 4) AS cost
    FROM dsp_classified
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        CASE WHEN round(sum(cost) OVER budget, 4) > 0 THEN cost / sum(cost) OVER budget END AS share,
        (rank() OVER (budget ORDER BY cost DESC))::INT AS place
    FROM weeks
    WINDOW budget AS (PARTITION BY week_start, brand)
)
SELECT shares.*, earlier.share AS previous_share
FROM shares
LEFT JOIN shares AS earlier
    ON earlier.brand = shares.brand AND earlier.dsp = shares.dsp AND earlier.week_start = shares.week_start - 7
