SELECT campaign_id, coalesce(sum(amount), 0) AS outflow
FROM links
JOIN expenses USING (expense_id)
WHERE kind = 'incurs'
GROUP BY ALL
