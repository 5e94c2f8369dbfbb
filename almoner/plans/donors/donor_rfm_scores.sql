WITH giving AS (
    SELECT donor_id, max(deposit_date) AS last_gift, count(*) AS gift_count, sum(amount) AS total
    FROM funds
    SEMI JOIN donors USING (donor_id)
    WHERE amount > 0 AND deposit_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_gift) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY gift_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM giving
