SELECT campaign_id, cost, name, description, start_date, end_date
FROM campaigns
WHERE end_date < TIMESTAMP '2025-07-01'
