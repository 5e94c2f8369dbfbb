WITH typed AS (
    SELECT DISTINCT request_id, name, contact_info,
           if(length(name) > 200 OR length(contact_info) > 50, 'bad_value', 'accepted') AS status
    FROM requests
    WHERE kind = 'register_volunteer'
), accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(volunteer_id), 0) FROM volunteers)
               + row_number() OVER (ORDER BY request_id) AS volunteer_id,
           name, contact_info, 0 AS num_participated_in, 'Beginner' AS tier
    FROM typed
    WHERE status = 'accepted'
)
SELECT request_id, status, accepted.* EXCLUDE (request_id)
FROM typed
LEFT JOIN accepted USING (request_id)
