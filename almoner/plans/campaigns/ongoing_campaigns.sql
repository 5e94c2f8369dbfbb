SELECT campaign_id, cost, name, description, start_date, end_date
FROM campaigns
WHERE TIMESTAMP '2025-07-01' BETWEEN start_date AND end_date
