WITH checks AS (
    SELECT feed, file_name, line_no, unnest([
        ('date', 'missing', cells.date, coalesce(cells.date, '') = ''),
        ('date', 'bad_date', cells.date, cells.date <> '' AND date IS NULL),
        ('campaign_id', 'bad_number', cells.campaign_id, campaign_id IS NULL),
        ('campaign', 'missing', campaign, coalesce(campaign, '') = ''),
        ('campaign', 'too_long', campaign, length(campaign) > 75),
        ('placement_id', 'bad_number', cells.placement_id, feed = 'dcm' AND placement_id IS NULL),
        ('placement', 'missing', placement, feed = 'dcm' AND coalesce(placement, '') = ''),
        ('placement', 'too_long', placement, length(placement) > 75),
        ('impressions', 'bad_number', cells.impressions, impressions IS NULL),
        ('clicks', 'bad_number', cells.clicks, clicks IS NULL),
        ('reach', 'bad_number', cells.reach, feed = 'dcm' AND reach IS NULL),
        ('cost', 'bad_number', cells.cost, feed = 'dsp' AND cost IS NULL)
    ]) AS test
    FROM {typed_lines}
)
SELECT feed, file_name, line_no, test[1] AS column_name, test[2] AS problem, test[3] AS cell_text
FROM checks
WHERE test[4]
