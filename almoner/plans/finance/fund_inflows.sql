SELECT campaign_id, coalesce(sum(amount), 0) AS inflow
FROM funds
GROUP BY ALL
