WITH received AS (
    SELECT campaign_id, sum(amount) AS amount FROM funds GROUP BY ALL
), spent AS (
    SELECT campaign_id, sum(amount) AS amount FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
    GROUP BY ALL
), typed AS (
    SELECT *, if(kind = 'add_donation', deposit_date, expense_date) AS typed_date,
           CASE WHEN amount SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *'
                THEN TRY_CAST(round(TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) END AS money,
           CASE WHEN typed_date SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
                     AND typed_date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(typed_date, ' ') AS TIMESTAMP) END AS dated
    FROM (SELECT DISTINCT * FROM requests WHERE kind IN ('add_donation', 'add_expense'))
), batch AS (
    SELECT campaign_id,
           sum(money) FILTER (
               kind = 'add_donation' AND (typed_date IS NULL OR dated IS NOT NULL)
               AND coalesce(length(payment_method), 0) <= 150
               AND (donor_id IS NULL OR donor_id IN (SELECT donor_id FROM donors))
           ) AS donated,
           sum(money) FILTER (
               kind = 'add_expense' AND (typed_date IS NULL OR dated IS NOT NULL OR trim(typed_date, ' ') = 't')
               AND coalesce(length(expense_type), 0) <= 75
           ) AS booked
    FROM typed
    GROUP BY campaign_id
)
SELECT campaign_id, coalesce(received.amount, 0) - coalesce(spent.amount, 0) AS opening_balance,
       coalesce(received.amount, 0) + coalesce(donated, 0) AS inflow,
       coalesce(spent.amount, 0) + coalesce(booked, 0) AS outflow, inflow - outflow AS net_balance
FROM campaigns
LEFT JOIN received USING (campaign_id)
LEFT JOIN spent USING (campaign_id)
LEFT JOIN batch USING (campaign_id)
ANTI JOIN (SELECT campaign_id FROM requests WHERE kind = 'delete_campaign') USING (campaign_id)
