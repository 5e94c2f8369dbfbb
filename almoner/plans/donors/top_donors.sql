WITH totals AS (SELECT donor_id, sum(amount) AS total FROM funds GROUP BY ALL)
SELECT name, total AS total_donated
FROM donors
LEFT JOIN totals USING (donor_id)
WHERE total >= ALL (SELECT total FROM totals)
