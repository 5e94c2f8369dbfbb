WITH listed AS (
    SELECT DISTINCT l.campaign_id, event_id, e.name AS event_name, e.location, e.event_time
    FROM links l
    JOIN org_events e USING (event_id)
    WHERE l.kind = 'holds' AND e.event_time < TIMESTAMP '2025-07-01 12:00:00'
)
SELECT campaign_id, c.name AS campaign_name, event_id, event_name, location, event_time,
       event_time::DATE::VARCHAR AS event_date,
       if(event_id IS NULL, NULL, rank() OVER (PARTITION BY campaign_id ORDER BY event_time)) AS event_rank
FROM campaigns c
LEFT JOIN listed USING (campaign_id)
WHERE c.end_date < TIMESTAMP '2025-07-01'
