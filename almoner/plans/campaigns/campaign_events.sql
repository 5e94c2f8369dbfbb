SELECT DISTINCT l.campaign_id, event_id, e.name, e.location, e.event_time
FROM links l
JOIN org_events e USING (event_id)
WHERE l.kind = 'holds' AND l.campaign_id IS NOT NULL
