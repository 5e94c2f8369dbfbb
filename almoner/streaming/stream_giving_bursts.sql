WITH gaps AS (
    SELECT *, deposit_date > lag(deposit_date) OVER (PARTITION BY donor_id ORDER BY deposit_date) + INTERVAL 36 HOUR
                  AS after_gap
    FROM funds
    WHERE donor_id IS NOT NULL AND deposit_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY donor_id ORDER BY deposit_date) AS burst
    FROM gaps
)
SELECT donor_id, min(deposit_date) AS burst_start, max(deposit_date) AS burst_end,
       count(*) AS deposit_count, coalesce(sum(amount), 0) AS total
FROM numbered
GROUP BY donor_id, burst
HAVING count(*) >= 3
