WITH entries AS (
    SELECT campaign_id, deposit_date::DATE AS ledger_date, amount AS received FROM funds
    UNION ALL BY NAME
    SELECT campaign_id, expense_date::DATE AS ledger_date, amount AS spent
    FROM links
    JOIN expenses USING (expense_id)
    WHERE kind = 'incurs'
), days AS (
    SELECT campaign_id, ledger_date, coalesce(sum(received), 0) AS inflow, coalesce(sum(spent), 0) AS outflow
    FROM entries
    SEMI JOIN campaigns USING (campaign_id)
    WHERE ledger_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY campaign_id ORDER BY ledger_date) AS closing_balance
FROM days
