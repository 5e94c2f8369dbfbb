WITH years AS (
    SELECT donor_id, year(deposit_date)::INTEGER AS gift_year, sum(amount) AS total
    FROM funds
    SEMI JOIN donors USING (donor_id)
    WHERE amount > 0 AND deposit_date IS NOT NULL
    GROUP BY ALL
), cohorts AS (
    SELECT donor_id, min(gift_year) AS cohort_year, count(*) OVER (PARTITION BY min(gift_year)) AS cohort_size
    FROM years
    GROUP BY donor_id
)
SELECT c.cohort_year, y.gift_year, c.cohort_size, count(*) AS active_donors,
       count(previous.donor_id) AS retained_donors, sum(y.total) AS total
FROM years y
JOIN cohorts c ON c.donor_id = y.donor_id
LEFT JOIN years previous ON previous.donor_id = y.donor_id AND previous.gift_year = y.gift_year - 1
GROUP BY ALL
