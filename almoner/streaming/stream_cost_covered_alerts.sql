WITH running AS (
    SELECT campaign_id, cost, deposit_date::DATE AS covered_on,
           sum(amount) OVER (PARTITION BY campaign_id ORDER BY deposit_date::DATE) AS raised_by_then
    FROM funds
    JOIN campaigns USING (campaign_id)
    WHERE cost > 0 AND deposit_date IS NOT NULL AND amount IS NOT NULL
)
SELECT DISTINCT ON (campaign_id) *
FROM running
WHERE raised_by_then >= cost
ORDER BY campaign_id, covered_on
