WITH asked AS (
    SELECT DISTINCT request_id, kind,
           CASE kind WHEN 'delete_event' THEN event_id WHEN 'delete_volunteer' THEN volunteer_id
                     WHEN 'delete_donor' THEN donor_id ELSE member_id END AS record_id
    FROM requests
    WHERE kind IN ('delete_event', 'delete_volunteer', 'delete_donor', 'delete_member')
), records (kind, record_id, uses) AS (
    SELECT 'delete_event', event_id, count(*) FILTER (kind IN ('holds', 'scheduled_for', 'supports'))
    FROM org_events LEFT JOIN links USING (event_id) GROUP BY event_id
    UNION ALL
    SELECT 'delete_volunteer', volunteer_id, count(*) FILTER (kind IN ('participates_in', 'scheduled_for'))
    FROM volunteers LEFT JOIN links USING (volunteer_id) GROUP BY volunteer_id
    UNION ALL
    SELECT 'delete_donor', donor_id, count(deposit_id)
    FROM donors LEFT JOIN funds USING (donor_id) GROUP BY donor_id
    UNION ALL
    SELECT 'delete_member', member_id, count(*) FILTER (kind = 'supports')
    FROM members LEFT JOIN links USING (member_id) GROUP BY member_id
)
SELECT request_id, kind, record_id,
       CASE WHEN uses > 0 THEN 'referenced'
            WHEN uses = 0 AND request_id = min(request_id) OVER (PARTITION BY kind, record_id) THEN 'deleted'
            ELSE 'not_found' END AS status,
       coalesce(uses, 0) AS reference_count
FROM asked
LEFT JOIN records USING (kind, record_id)
