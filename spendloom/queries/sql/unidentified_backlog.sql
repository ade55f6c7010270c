WITH kinds AS (
    SELECT
        *,
        unnest(['brand', 'sub_brand', 'dsp']) AS label_kind,
        unnest([brand = 'unidentified brand', sub_brand = 'unidentified subbrand', dsp = 'unidentified dsp']) AS lacks
    FROM {labelled_facts}
    WHERE feed = 'dsp'
), totals AS (
    SELECT label_kind, campaign_id, campaign, round(sum(cost), 4) AS cost, count(*) AS day_count, max(date) AS last_date
    FROM kinds
    WHERE lacks
    GROUP BY ALL
)
SELECT
    label_kind,
    (row_number() OVER (PARTITION BY label_kind ORDER BY cost DESC, campaign_id, campaign))::INT AS place,
    * EXCLUDE (label_kind)
FROM totals
QUALIFY place <= 50
