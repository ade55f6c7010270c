SELECT
    feed, id,
    coalesce(nullif(brand, ''), 'unidentified brand') AS brand,
    coalesce(nullif(nullif(sub_brand, ''), 'unidentified sub brand'), 'unidentified subbrand') AS sub_brand,
    coalesce(nullif(dsp, ''), 'unidentified dsp') AS dsp
FROM {classified_facts} AS kept
WHERE '' IN (kept.brand, kept.sub_brand, kept.dsp) OR kept.sub_brand = 'unidentified sub brand'
