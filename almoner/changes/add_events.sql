WITH typed AS (
    SELECT *,
           CASE WHEN event_time SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND event_time NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(event_time, ' ') AS TIMESTAMP) END AS held,
           CASE WHEN event_time IS NOT NULL AND held IS NULL OR length(name) > 200 OR length(location) > 100
                THEN 'bad_value'
                WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'accepted'
                ELSE 'unknown_campaign' END AS status
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_event')
), accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(event_id), 0) FROM org_events)
               + row_number() OVER (ORDER BY request_id) AS event_id,
           campaign_id, name, location, held AS event_time, 0::DECIMAL(15, 2) AS fundraised_amount
    FROM typed
    WHERE status = 'accepted'
)
SELECT request_id, status, accepted.* EXCLUDE (request_id)
FROM typed
LEFT JOIN accepted USING (request_id)
