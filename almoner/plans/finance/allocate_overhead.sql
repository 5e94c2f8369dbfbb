WITH income AS (
    SELECT year(deposit_date)::INTEGER AS ledger_year, campaign_id, sum(amount) AS inflow
    FROM funds
    SEMI JOIN campaigns USING (campaign_id)
    WHERE deposit_date IS NOT NULL
    GROUP BY ALL
    HAVING sum(amount) > 0
), overhead AS (
    SELECT year(expense_date)::INTEGER AS ledger_year, (sum(amount) * 100)::HUGEINT AS cents
    FROM links
    JOIN expenses USING (expense_id)
    WHERE kind = 'incurs' AND campaign_id IS NULL
    GROUP BY ALL
), claims AS (
    SELECT ledger_year, campaign_id, inflow, coalesce(cents, 0) AS to_share,
           to_share * (inflow * 100)::HUGEINT AS claim,
           sum((inflow * 100)::HUGEINT) OVER (PARTITION BY ledger_year) AS divisor
    FROM income
    LEFT JOIN overhead USING (ledger_year)
), floors AS (
    SELECT *, (claim % divisor + divisor) % divisor AS remainder, (claim - remainder) // divisor AS cents
    FROM claims
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY ledger_year ORDER BY remainder DESC, campaign_id) AS place,
           to_share - sum(cents) OVER (PARTITION BY ledger_year) AS spare
    FROM floors
)
SELECT ledger_year, campaign_id, inflow, (cents + (place <= spare)::INTEGER)::DECIMAL(25, 0) * 0.01 AS overhead_share
FROM queue
