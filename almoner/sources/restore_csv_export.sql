SELECT event_id, name, location, description, event_time, fundraised_amount
FROM org_events
