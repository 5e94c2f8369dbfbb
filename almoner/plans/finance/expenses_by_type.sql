SELECT expense_type, sum(amount) AS total_expenses
FROM expenses
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST
