SELECT name AS campaign_name, sum(amount) AS total_cost
FROM links
JOIN campaigns USING (campaign_id)
JOIN expenses USING (expense_id)
WHERE kind = 'incurs'
GROUP BY ALL
