SELECT campaign_id, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM {typed_lines}
WHERE feed = 'dcm' AND campaign_id IS NOT NULL
GROUP BY campaign_id
QUALIFY line_estimate >= 0.0015 * total_lines
