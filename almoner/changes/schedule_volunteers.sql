WITH scheduled AS (
    SELECT event_id, volunteer_id FROM links WHERE kind = 'scheduled_for'
), free AS (
    SELECT h.event_id, p.volunteer_id
    FROM links h
    JOIN links p USING (campaign_id)
    WHERE h.kind = 'holds' AND p.kind = 'participates_in' AND p.volunteer_id IN (SELECT volunteer_id FROM volunteers)
    EXCEPT
    FROM scheduled
)
SELECT r.*,
       CASE WHEN (event_id IN (SELECT event_id FROM org_events)) IS NOT TRUE THEN 'unknown_event'
            WHEN (event_id IN (SELECT event_id FROM free)) IS NOT TRUE THEN 'nobody_available'
            WHEN (volunteer_id IN (SELECT volunteer_id FROM volunteers)) IS NOT TRUE THEN 'unknown_volunteer'
            WHEN request_id > min(request_id) OVER (PARTITION BY volunteer_id, event_id)
                 OR EXISTS (FROM scheduled s WHERE s.volunteer_id = r.volunteer_id AND s.event_id = r.event_id)
            THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM (SELECT DISTINCT request_id, volunteer_id, event_id FROM requests WHERE kind = 'schedule_volunteer') r
