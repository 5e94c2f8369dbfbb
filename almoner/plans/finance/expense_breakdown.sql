SELECT expense_type, total,
       CASE WHEN total IS NOT NULL
            THEN if(total < 0, '-', '') || format('{:,}', floor(abs(total))::BIGINT) || right(total::VARCHAR, 3)
       END AS total_text
FROM (SELECT expense_type, sum(amount) AS total FROM expenses GROUP BY ALL)
