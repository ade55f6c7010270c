-- DuckDB measures edits in bytes, so each pair of words is first respelled in one-byte characters.
WITH tokens AS (
    SELECT regexp_extract(lower(trim(campaign, ' ')), '^[^_ -]*') AS token, count(*) AS fact_rows
    FROM {labelled_facts}
    WHERE brand = 'unidentified brand'
    GROUP BY token
), pairs AS (
    SELECT
        *,
        array_to_string(list_distinct(string_split(token || lower(brand), '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM tokens, (SELECT DISTINCT brand FROM classifications WHERE brand <> '')
    WHERE length(token) >= 4
)
SELECT
    token, brand AS suggested_brand,
    levenshtein(translate(token, letters, bytes), translate(lower(brand), letters, bytes))::INT AS distance,
    fact_rows
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, brand) = 1
