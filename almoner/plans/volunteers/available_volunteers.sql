WITH free AS (
    SELECT h.event_id, p.volunteer_id
    FROM links h
    JOIN links p USING (campaign_id)
    WHERE h.kind = 'holds' AND p.kind = 'participates_in' AND h.event_id IS NOT NULL
    EXCEPT
    SELECT event_id, volunteer_id FROM links WHERE kind = 'scheduled_for'
)
SELECT event_id, volunteer_id, name, tier, num_participated_in
FROM free
JOIN volunteers USING (volunteer_id)
