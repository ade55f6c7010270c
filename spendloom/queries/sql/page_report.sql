WITH places AS (
    SELECT *, [
        key_place,
        row_number() OVER (ORDER BY ad_clicks DESC NULLS LAST, key_place),
        row_number() OVER (ORDER BY dsp_campaign NULLS FIRST, key_place),
        row_number() OVER (ORDER BY dsp_cost DESC NULLS LAST, key_place)
    ] AS row_numbers, (count(*) OVER () + 9) // 10 AS last_page
    FROM {report_in_key_order}
), requests AS (
    SELECT
        unnest(['default', 'clicks', 'campaign', 'last']) AS request,
        unnest(row_numbers) AS row_no,
        unnest([1, 3, 25, last_page]) AS page,
        * EXCLUDE (created_at, updated_at, key_place, row_numbers, last_page)
    FROM places
)
SELECT * EXCLUDE (page) FROM requests WHERE (row_no + 9) // 10 = page
