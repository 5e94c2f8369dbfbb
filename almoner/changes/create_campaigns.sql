WITH typed AS (
    SELECT *,
           CASE WHEN amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *'
                THEN TRY_CAST(round(TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) END AS cost,
           CASE WHEN start_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND start_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(start_date, ' ') AS TIMESTAMP) END AS starts,
           CASE WHEN end_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND end_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(end_date, ' ') AS TIMESTAMP) END AS ends,
           CASE WHEN trim(expense_date, ' ') = 't' THEN submitted_at::DATE::TIMESTAMP
                WHEN expense_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND expense_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(expense_date, ' ') AS TIMESTAMP) END AS booked,
           if(amount IS NOT NULL AND cost IS NULL OR start_date IS NOT NULL AND starts IS NULL
              OR end_date IS NOT NULL AND ends IS NULL OR expense_date IS NOT NULL AND booked IS NULL
              OR length(name) > 200 OR length(expense_type) > 75, 'bad_value', 'accepted') AS status
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'create_campaign')
), accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(campaign_id), 0) FROM campaigns)
               + row_number() OVER (ORDER BY request_id) AS campaign_id,
           (SELECT coalesce(max(expense_id), 0) FROM expenses)
               + row_number() OVER (ORDER BY request_id) AS expense_id,
           name, cost, starts AS start_date, ends AS end_date, booked AS expense_date
    FROM typed
    WHERE status = 'accepted'
)
SELECT request_id, status, accepted.* EXCLUDE (request_id)
FROM typed
LEFT JOIN accepted USING (request_id)
