SELECT deposit_date::DATE - age::INTEGER AS window_start, lower(trim(f.payment_method, ' ')) AS payment_method,
       count(*) AS deposit_count, coalesce(sum(amount), 0) AS total
FROM (SELECT *, unnest(range(7)) AS age FROM funds WHERE deposit_date IS NOT NULL) f
GROUP BY 1, 2
