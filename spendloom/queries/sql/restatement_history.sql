WITH openings AS (
    SELECT * FROM {sound_lines}
    WHERE feed = 'dsp'
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY date, name ORDER BY arrived_at, file_name, line_no)
)
SELECT
    date, campaign_id, campaign, (row_number() OVER versions)::INT AS version_no, impressions, clicks, cost, file_name,
    arrived_at AS known_from, lead(arrived_at) OVER versions AS known_until, lag(cost) OVER versions AS previous_cost
FROM openings
WINDOW versions AS (PARTITION BY date, name ORDER BY arrived_at, file_name, line_no)
