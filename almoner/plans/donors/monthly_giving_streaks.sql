WITH months AS (
    SELECT donor_id, date_trunc('month', deposit_date)::DATE AS month_start, sum(amount) AS total
    FROM funds
    SEMI JOIN donors USING (donor_id)
    WHERE amount > 0 AND deposit_date IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT m.donor_id, m.month_start AS first_month
    FROM months m
    ANTI JOIN months p ON p.donor_id = m.donor_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT m.donor_id, s.first_month, max(m.month_start) AS last_month, count(*) AS month_count, sum(m.total) AS total,
       last_month >= DATE '2025-06-01' AS still_giving
FROM months m
ASOF JOIN starts s ON s.donor_id = m.donor_id AND m.month_start >= s.first_month
GROUP BY 1, 2
HAVING count(*) >= 3
