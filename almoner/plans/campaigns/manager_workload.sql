WITH managed AS (
    SELECT DISTINCT employee_id, campaign_id, start_date, end_date
    FROM links
    JOIN campaigns USING (campaign_id)
    WHERE kind = 'manages'
), linked AS (
    SELECT m.employee_id, count(DISTINCT campaign_id) AS campaigns,
           count(DISTINCT l.event_id) FILTER (l.kind = 'holds') AS events,
           count(DISTINCT l.volunteer_id) FILTER (l.kind = 'participates_in') AS volunteers
    FROM managed m
    JOIN links l USING (campaign_id)
    GROUP BY ALL
), at_each_start AS (
    SELECT a.employee_id, a.campaign_id, count(*) AS running
    FROM managed a
    JOIN managed b ON a.employee_id = b.employee_id AND a.start_date BETWEEN b.start_date AND b.end_date
    GROUP BY ALL
)
SELECT employee_id, name, coalesce(campaigns, 0) AS campaign_count, coalesce(events, 0) AS event_count,
       coalesce(volunteers, 0) AS volunteer_count, coalesce(peak, 0) AS peak_campaigns
FROM employees
LEFT JOIN linked USING (employee_id)
LEFT JOIN (SELECT employee_id, max(running) AS peak FROM at_each_start GROUP BY ALL) USING (employee_id)
