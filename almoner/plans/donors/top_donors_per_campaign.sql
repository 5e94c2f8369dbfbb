WITH totals AS (
    SELECT campaign_id, donor_id, d.name AS donor_name, sum(amount) AS total
    FROM funds
    JOIN donors d USING (donor_id)
    SEMI JOIN campaigns USING (campaign_id)
    GROUP BY ALL
    HAVING sum(amount) > 0
)
SELECT *, rank() OVER (PARTITION BY campaign_id ORDER BY total DESC) AS donor_rank,
       total::DOUBLE / (sum(total) OVER (PARTITION BY campaign_id))::DOUBLE AS share
FROM totals
QUALIFY donor_rank <= 5
