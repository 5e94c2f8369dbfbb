WITH records AS (
    SELECT 'org_events' AS table_name, 'holds' AS kind, event_id AS record_id, fundraised_amount AS amount
    FROM org_events
    UNION ALL SELECT 'website_posts', 'updates', post_id, NULL FROM website_posts
    UNION ALL SELECT 'volunteers', 'participates_in', volunteer_id, NULL FROM volunteers
    UNION ALL SELECT 'expenses', 'incurs', expense_id, amount FROM expenses
), ties AS (
    SELECT kind,
           CASE kind WHEN 'holds' THEN event_id WHEN 'updates' THEN post_id
                     WHEN 'participates_in' THEN volunteer_id WHEN 'incurs' THEN expense_id END AS record_id,
           campaign_id IN (SELECT campaign_id FROM campaigns)
               OR kind = 'incurs' AND location IN (SELECT location FROM offices)
               OR kind = 'incurs' AND employee_id IN (SELECT employee_id FROM employees) AS has_owner
    FROM links
)
SELECT table_name, record_id, count(ties.kind) AS dangling_links, amount
FROM records
LEFT JOIN ties USING (kind, record_id)
GROUP BY ALL
HAVING count(*) FILTER (has_owner) = 0
