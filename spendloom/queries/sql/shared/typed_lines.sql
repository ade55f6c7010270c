-- Every line with its typed values, null where unreadable, and its original cells in "cells".
WITH numbers AS (
    SELECT line AS cells, [
        CASE
            WHEN coalesce(trim(cell, ' '), '') IN ('', 'NA', 'N/A', 'NaN', 'null') THEN '0'
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(cell, ' ')
        END
        FOR cell IN [campaign_id, placement_id, impressions, clicks, reach, cost]
    ] AS texts
    FROM {feed_lines} AS line
), parsed AS (
    SELECT
        cells,
        [try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS BIGINT) FOR text IN texts] AS wholes,
        [CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END FOR text IN texts] AS doubles
    FROM numbers
), typed AS (
    SELECT
        cells.feed, cells.file_name, cells.line_no, cells.arrived_at,
        CASE
            WHEN regexp_full_match(cells.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND cells.date NOT LIKE '0000%'
            THEN try_cast(cells.date AS DATE)
        END AS date,
        wholes[1] AS campaign_id,
        cells.campaign,
        CASE WHEN cells.feed = 'dcm' THEN wholes[2] END AS placement_id,
        cells.placement,
        doubles[3] AS impressions,
        wholes[4] AS clicks,
        CASE WHEN cells.feed = 'dcm' THEN doubles[5] END AS reach,
        CASE WHEN cells.feed = 'dsp' THEN doubles[6] END AS cost,
        cells
    FROM parsed
)
SELECT *, CASE
    WHEN date IS NULL THEN 'bad_date in date'
    WHEN campaign_id IS NULL THEN 'bad_number in campaign_id'
    WHEN coalesce(campaign, '') = '' THEN 'missing in campaign'
    WHEN length(campaign) > 75 THEN 'too_long in campaign'
    WHEN feed = 'dcm' AND placement_id IS NULL THEN 'bad_number in placement_id'
    WHEN feed = 'dcm' AND coalesce(placement, '') = '' THEN 'missing in placement'
    WHEN length(placement) > 75 THEN 'too_long in placement'
    WHEN impressions IS NULL THEN 'bad_number in impressions'
    WHEN clicks IS NULL THEN 'bad_number in clicks'
    WHEN feed = 'dcm' AND reach IS NULL THEN 'bad_number in reach'
    WHEN feed = 'dsp' AND cost IS NULL THEN 'bad_number in cost'
END AS problem
FROM typed
