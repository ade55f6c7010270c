WITH RECURSIVE uses AS (
    SELECT DISTINCT campaign_id, lower(trim(campaign, ' ')) AS plain_name
    FROM (
        SELECT campaign_id, campaign FROM dcm_raw
        UNION
        SELECT campaign_id, campaign FROM {valid_lines} WHERE feed = 'dcm'
    )
    WHERE campaign_id <> 0 AND plain_name <> ''
), reachable AS (
    SELECT campaign_id, campaign_id AS relative FROM uses
    UNION
    SELECT reachable.campaign_id, other.campaign_id
    FROM reachable JOIN uses AS own ON own.campaign_id = relative JOIN uses AS other USING (plain_name)
), members AS (
    SELECT campaign_id, min(relative) AS family_id FROM reachable GROUP BY campaign_id
)
SELECT * FROM members JOIN (
    SELECT family_id, count(DISTINCT campaign_id) AS family_ids, count(DISTINCT plain_name) AS family_names
    FROM members JOIN uses USING (campaign_id)
    GROUP BY family_id
) USING (family_id)
