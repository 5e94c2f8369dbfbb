WITH typed AS (
    SELECT *, (volunteer_id IN (SELECT volunteer_id FROM volunteers)) IS TRUE AS known_volunteer,
           request_id > min(request_id) OVER (PARTITION BY kind, parent_request_id, volunteer_id) AS repeated,
           CASE WHEN amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *'
                THEN TRY_CAST(round(TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) END AS money,
           CASE WHEN start_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND start_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(start_date, ' ') AS TIMESTAMP) END AS starts,
           CASE WHEN end_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND end_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(end_date, ' ') AS TIMESTAMP) END AS ends,
           CASE WHEN expense_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND expense_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(expense_date, ' ') AS TIMESTAMP) END AS booked,
           CASE WHEN event_time SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND event_time NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(event_time, ' ') AS TIMESTAMP) END AS held
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'create_campaign' OR kind LIKE 'setup%')
), created AS (
    SELECT request_id, kind,
           if(amount IS NOT NULL AND money IS NULL OR start_date IS NOT NULL AND starts IS NULL
              OR end_date IS NOT NULL AND ends IS NULL OR trim(expense_date, ' ') <> 't' AND booked IS NULL
              OR length(name) > 200 OR length(expense_type) > 75, 'bad_value', 'accepted') AS status
    FROM typed
    WHERE kind = 'create_campaign'
), new_campaigns AS (
    SELECT request_id AS parent_request_id,
           (SELECT coalesce(max(campaign_id), 0) FROM campaigns) + row_number() OVER (ORDER BY request_id) AS campaign
    FROM created
    WHERE status = 'accepted'
), steps AS (
    SELECT request_id, kind, campaign,
           CASE WHEN kind = 'setup_register' AND (length(name) > 200 OR length(contact_info) > 50) THEN 'bad_value'
                WHEN kind = 'setup_event'
                     AND (length(name) > 200 OR length(location) > 100 OR event_time IS NOT NULL AND held IS NULL)
                THEN 'bad_value'
                WHEN campaign IS NULL THEN 'no_parent'
                WHEN kind = 'setup_enroll' AND NOT known_volunteer THEN 'unknown_volunteer'
                WHEN kind = 'setup_enroll' AND repeated THEN 'duplicate'
                ELSE 'accepted' END AS status
    FROM typed
    LEFT JOIN new_campaigns USING (parent_request_id)
    WHERE kind IN ('setup_register', 'setup_enroll', 'setup_event')
), new_events AS (
    SELECT request_id AS parent_request_id, campaign,
           (SELECT coalesce(max(event_id), 0) FROM org_events) + row_number() OVER (ORDER BY request_id) AS new_event
    FROM steps
    WHERE kind = 'setup_event' AND status = 'accepted'
), shifts AS (
    SELECT request_id, kind, campaign, new_event,
           CASE WHEN new_event IS NULL THEN 'no_parent'
                WHEN NOT known_volunteer THEN 'unknown_volunteer'
                WHEN campaign NOT IN (SELECT campaign FROM steps WHERE kind = 'setup_enroll' AND status = 'accepted')
                THEN 'nobody_available'
                WHEN repeated THEN 'duplicate'
                ELSE 'accepted' END AS status
    FROM typed
    LEFT JOIN new_events USING (parent_request_id)
    WHERE kind = 'setup_schedule'
), decided AS (
    SELECT created.*, campaign FROM created LEFT JOIN new_campaigns ON parent_request_id = request_id
    UNION ALL BY NAME
    SELECT steps.*, new_event FROM steps LEFT JOIN new_events ON parent_request_id = request_id
    UNION ALL BY NAME
    SELECT * FROM shifts
)
SELECT request_id, kind, status,
       if(status = 'accepted', campaign, NULL) AS campaign_id, if(status = 'accepted', new_event, NULL) AS event_id
FROM decided
