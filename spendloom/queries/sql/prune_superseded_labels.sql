SELECT
    feed, id, date, campaign_id, brand, sub_brand, dsp, impressions,
    first(id) OVER (PARTITION BY feed, date, name ORDER BY updated_at DESC, id DESC) AS kept_id
FROM {classified_facts}
QUALIFY id <> kept_id
