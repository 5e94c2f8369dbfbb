WITH gave AS (
    SELECT campaign_id, donor_id, count(*) OVER (PARTITION BY campaign_id) AS donors
    FROM (SELECT DISTINCT campaign_id, donor_id FROM funds WHERE donor_id IS NOT NULL)
    SEMI JOIN campaigns USING (campaign_id)
), pairs AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_donors,
           max(a.donors + b.donors) - count(*) AS all_donors
    FROM gave a
    JOIN gave b ON a.donor_id = b.donor_id AND a.campaign_id < b.campaign_id
    GROUP BY 1, 2
)
SELECT campaign_a, campaign_b, shared_donors, shared_donors / all_donors AS jaccard
FROM pairs
WHERE shared_donors >= 5 AND 10 * shared_donors >= 3 * all_donors
