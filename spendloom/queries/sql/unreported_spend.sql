WITH judged AS (
    SELECT *, (
        SELECT coalesce(max(CASE WHEN ad.sub_brand <> own.sub_brand THEN 1 WHEN ad.dsp <> own.dsp THEN 2 ELSE 3 END), 0)
        FROM dcm_classified AS ad
        WHERE ad.date = own.date AND ad.brand = own.brand
    ) AS labels_paired
    FROM dsp_classified AS own
)
SELECT
    campaign_id, campaign, brand, sub_brand, dsp, ['brand', 'sub_brand', 'dsp'][labels_paired + 1] AS failed_label,
    count(*) AS day_count, min(date) AS first_date, max(date) AS last_date, sum(cost) AS cost
FROM judged
WHERE labels_paired < 3
GROUP BY ALL
