WITH received AS (
    SELECT campaign_id, sum(amount) AS amount FROM funds GROUP BY ALL
), spent AS (
    SELECT campaign_id, sum(amount) AS amount FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
    GROUP BY ALL
), raised AS (
    SELECT campaign_id, sum(fundraised_amount) AS amount
    FROM (SELECT DISTINCT campaign_id, event_id FROM links WHERE kind = 'holds')
    JOIN org_events USING (event_id)
    GROUP BY ALL
)
SELECT campaign_id, cost AS stated_cost, coalesce(spent.amount, 0) AS booked_expenses,
       booked_expenses - cost AS over_budget, coalesce(raised.amount, 0) AS event_takings,
       coalesce(received.amount, 0) AS deposits, event_takings - deposits AS income_gap
FROM campaigns
LEFT JOIN received USING (campaign_id)
LEFT JOIN spent USING (campaign_id)
LEFT JOIN raised USING (campaign_id)
