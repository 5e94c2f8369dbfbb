WITH typed AS (
    SELECT *,
           CASE WHEN amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *'
                THEN TRY_CAST(round(TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) END AS money,
           CASE WHEN deposit_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND deposit_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(deposit_date, ' ') AS TIMESTAMP) END AS deposited,
           CASE WHEN amount IS NOT NULL AND money IS NULL OR deposit_date IS NOT NULL AND deposited IS NULL
                     OR length(payment_method) > 150 THEN 'bad_value'
                WHEN campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
                THEN 'unknown_campaign'
                WHEN donor_id IS NOT NULL AND donor_id NOT IN (SELECT donor_id FROM donors) THEN 'unknown_donor'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_donation')
), accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(deposit_id), 0) FROM funds)
               + row_number() OVER (ORDER BY request_id) AS deposit_id,
           campaign_id, donor_id, money AS amount, deposited AS deposit_date, payment_method
    FROM typed
    WHERE status = 'accepted'
)
SELECT request_id, status, accepted.* EXCLUDE (request_id)
FROM typed
LEFT JOIN accepted USING (request_id)
