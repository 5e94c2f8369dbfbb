SELECT name AS event_name, fundraised_amount
FROM org_events
WHERE fundraised_amount > 0
