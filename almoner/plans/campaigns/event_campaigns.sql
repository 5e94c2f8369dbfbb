SELECT DISTINCT event_id, campaign_id
FROM links
WHERE kind = 'holds' AND event_id IS NOT NULL AND campaign_id IS NOT NULL
