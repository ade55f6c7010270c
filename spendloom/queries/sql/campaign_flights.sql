WITH active AS (
    SELECT * FROM {raw_facts} WHERE impressions > 0 AND campaign_id <> 0
), days AS (
    SELECT DISTINCT feed, campaign_id, date FROM active
), starts AS (
    SELECT *, (row_number() OVER (PARTITION BY feed, campaign_id ORDER BY date))::INT AS flight_no
    FROM days
    WHERE NOT EXISTS (
        SELECT * FROM days AS earlier
        WHERE earlier.feed = days.feed AND earlier.campaign_id = days.campaign_id AND days.date - earlier.date IN (1, 2)
    )
)
SELECT
    feed, campaign_id, flight_no, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS active_days,
    sum(impressions) AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
FROM active ASOF JOIN starts USING (feed, campaign_id, date)
GROUP BY ALL
