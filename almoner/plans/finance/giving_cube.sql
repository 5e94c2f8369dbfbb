WITH deposits AS (
    SELECT year(deposit_date)::INTEGER AS deposit_year, tier, lower(trim(payment_method, ' ')) AS payment_method,
           donor_id, amount
    FROM funds
    LEFT JOIN donors USING (donor_id)
)
SELECT grouping(deposit_year, tier, payment_method)::INTEGER AS rollup_level, deposit_year, tier, payment_method,
       count(*) AS deposit_count, count(DISTINCT donor_id) AS donor_count, coalesce(sum(amount), 0) AS total
FROM deposits
GROUP BY CUBE (deposit_year, tier, payment_method)
HAVING count(*) > 0
