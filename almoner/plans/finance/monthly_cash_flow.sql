WITH entries AS (
    SELECT date_trunc('month', deposit_date)::DATE AS month_start, amount AS received FROM funds
    UNION ALL BY NAME
    SELECT date_trunc('month', expense_date)::DATE AS month_start, amount AS spent FROM expenses
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries
), months AS (
    SELECT month_start, coalesce(sum(received), 0) AS inflow, coalesce(sum(spent), 0) AS outflow
    FROM calendar
    LEFT JOIN entries USING (month_start)
    GROUP BY ALL
)
SELECT m.*, m.inflow - m.outflow AS net,
       sum(m.inflow - m.outflow) OVER (ORDER BY m.month_start) AS running_balance,
       earlier.inflow AS inflow_year_before
FROM months m
LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 YEAR = m.month_start
