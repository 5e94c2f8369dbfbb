WITH received AS (
    SELECT campaign_id, sum(amount) AS amount FROM funds GROUP BY ALL
), spent AS (
    SELECT campaign_id, sum(amount) AS amount FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
    GROUP BY ALL
)
SELECT r.campaign_id, coalesce(r.amount, 0) AS inflow, coalesce(s.amount, 0) AS outflow,
       inflow - outflow AS net_balance, inflow < outflow AS is_negative
FROM received r
LEFT JOIN spent s ON s.campaign_id IS NOT DISTINCT FROM r.campaign_id
