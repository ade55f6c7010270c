WITH days AS (
    SELECT
        feed, date, count(*) AS fact_rows,
        count(*) FILTER (
            brand <> 'unidentified brand' AND sub_brand <> 'unidentified subbrand' AND dsp <> 'unidentified dsp'
        ) AS identified_rows,
        sum(impressions) AS total,
        sum(impressions * (brand <> 'unidentified brand')::INT) AS with_brand,
        sum(impressions * (sub_brand <> 'unidentified subbrand')::INT) AS with_sub_brand,
        sum(impressions * (dsp <> 'unidentified dsp')::INT) AS with_dsp
    FROM {labelled_facts}
    GROUP BY feed, date
)
SELECT
    feed, date, fact_rows, identified_rows, total AS impressions,
    CASE WHEN total > 0 THEN with_brand / total END AS brand_share,
    CASE WHEN total > 0 THEN with_sub_brand / total END AS sub_brand_share,
    CASE WHEN total > 0 THEN with_dsp / total END AS dsp_share
FROM days
