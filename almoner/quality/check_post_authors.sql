SELECT employee_id, post_id, count(*) AS row_count
FROM links
ANTI JOIN employees USING (employee_id)
WHERE kind = 'posts' AND employee_id IS NOT NULL
GROUP BY ALL
