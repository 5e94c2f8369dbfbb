WITH spent AS (
    SELECT campaign_id, sum(amount) AS amount FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
    GROUP BY ALL
)
SELECT f.campaign_id, count(*) AS deposit_count, coalesce(sum(f.amount), 0) AS inflow,
       coalesce(max(s.amount), 0) AS outflow, inflow - outflow AS net_balance, max(f.deposit_date) AS last_deposit
FROM funds f
LEFT JOIN spent s ON s.campaign_id IS NOT DISTINCT FROM f.campaign_id
GROUP BY f.campaign_id
