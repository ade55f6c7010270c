WITH days AS (
    SELECT campaign_id, date, campaign
    FROM dcm_raw
    WHERE campaign_id <> 0
    GROUP BY campaign_id, date, campaign
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY count(*) DESC, campaign) = 1
), marked AS (
    SELECT *, campaign IS DISTINCT FROM lag(campaign) OVER (PARTITION BY campaign_id ORDER BY date) AS is_new FROM days
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY campaign_id ORDER BY date))::INT AS version_no FROM marked
)
SELECT
    campaign_id, version_no, campaign, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY campaign_id ORDER BY version_no) AS valid_to, count(*) AS day_count
FROM numbered
GROUP BY campaign_id, version_no, campaign
