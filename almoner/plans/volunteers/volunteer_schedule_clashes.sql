WITH shifts AS (
    SELECT DISTINCT volunteer_id, event_id, epoch_us(event_time) AS micros
    FROM links
    JOIN volunteers USING (volunteer_id)
    JOIN org_events USING (event_id)
    WHERE kind = 'scheduled_for'
)
SELECT volunteer_id, a.event_id AS first_event_id, b.event_id AS second_event_id,
       (b.micros - a.micros) // 60000000 AS minutes_apart
FROM shifts a
JOIN shifts b USING (volunteer_id)
WHERE (a.micros < b.micros OR a.micros = b.micros AND a.event_id < b.event_id) AND minutes_apart < 240
