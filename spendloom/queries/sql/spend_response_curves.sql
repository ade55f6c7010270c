SELECT
    brand, dsp, count(*) AS row_count,
    regr_slope(ln(clicks), ln(cost)) AS elasticity,
    regr_intercept(ln(clicks), ln(cost)) AS intercept,
    pow(corr(ln(clicks), ln(cost)), 2) AS r_squared
FROM dsp_classified
WHERE cost > 0 AND clicks > 0
GROUP BY brand, dsp
HAVING count(*) >= 20 AND count(DISTINCT cost) > 1 AND count(DISTINCT clicks) > 1
