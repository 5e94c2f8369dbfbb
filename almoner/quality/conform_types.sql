WITH fields AS (
    UNPIVOT (SELECT DISTINCT * FROM requests)
    ON amount, num_participated_in, start_date, end_date, event_time, expense_date, deposit_date,
       name, payment_method, location, expense_type, contact_info, tier
    INTO NAME field VALUE typed
), parsed AS (
    SELECT request_id, field, typed, trim(typed, ' ') AS bare,
           CASE field WHEN 'name' THEN 200 WHEN 'payment_method' THEN 150 WHEN 'location' THEN 100
                      WHEN 'expense_type' THEN 75 WHEN 'contact_info' THEN 50 WHEN 'tier' THEN 50 END AS max_length,
           CASE field WHEN 'amount' THEN bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?'
                      WHEN 'num_participated_in' THEN bare SIMILAR TO '[+-]?[0-9]+' END AS is_number,
           CASE WHEN is_number AND field = 'amount'
                THEN TRY_CAST(round(TRY_CAST(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2))
                WHEN is_number THEN TRY_CAST(bare AS INTEGER) END AS number_value,
           CASE WHEN max_length IS NOT NULL OR is_number IS NOT NULL THEN NULL
                WHEN field = 'expense_date' AND bare = 't' THEN submitted_at::DATE::TIMESTAMP
                WHEN bare SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' AND bare >= '0001'
                THEN TRY_CAST(bare AS TIMESTAMP) END AS time_value
    FROM fields
)
SELECT request_id, field,
       CASE WHEN length(typed) > max_length THEN 'too_long'
            WHEN max_length IS NOT NULL OR number_value IS NOT NULL OR time_value IS NOT NULL THEN 'ok'
            WHEN is_number THEN 'overflow'
            ELSE 'malformed' END AS outcome,
       number_value, time_value
FROM parsed
