WITH present AS (
    SELECT DISTINCT dsp, campaign_id, date FROM dsp_classified WHERE campaign_id <> 0
), calendar AS (
    SELECT dsp, campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM present
    GROUP BY dsp, campaign_id
), gaps AS (
    SELECT dsp, campaign_id, day, (min(date) FILTER (date > day) - max(date) FILTER (date < day) - 1)::INT AS gap_days
    FROM calendar JOIN present USING (dsp, campaign_id)
    GROUP BY dsp, campaign_id, day
    HAVING NOT bool_or(date = day)
)
SELECT
    dsp, campaign_id, day AS date, gap_days,
    NOT EXISTS (SELECT * FROM present WHERE present.dsp = gaps.dsp AND present.date = gaps.day) AS platform_outage
FROM gaps
