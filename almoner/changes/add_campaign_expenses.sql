WITH typed AS (
    SELECT *,
           CASE WHEN amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *'
                THEN TRY_CAST(round(TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) END AS money,
           CASE WHEN trim(expense_date, ' ') = 't' THEN submitted_at::DATE::TIMESTAMP
                WHEN expense_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND expense_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(expense_date, ' ') AS TIMESTAMP) END AS booked,
           CASE WHEN amount IS NOT NULL AND money IS NULL OR expense_date IS NOT NULL AND booked IS NULL
                     OR length(expense_type) > 75 THEN 'bad_value'
                WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'accepted'
                ELSE 'unknown_campaign' END AS status
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_expense')
), accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(expense_id), 0) FROM expenses)
               + row_number() OVER (ORDER BY request_id) AS expense_id,
           campaign_id, money AS amount, booked AS expense_date, purpose, expense_type
    FROM typed
    WHERE status = 'accepted'
)
SELECT request_id, status, accepted.* EXCLUDE (request_id)
FROM typed
LEFT JOIN accepted USING (request_id)
