WITH given AS (
    SELECT campaign_id, count(*) AS deposits, count(DISTINCT donor_id) AS donors, sum(amount) AS received
    FROM funds
    GROUP BY ALL
), linked AS (
    SELECT campaign_id,
           sum(amount) FILTER (kind = 'incurs') AS spent,
           count(DISTINCT event_id) FILTER (kind = 'holds') AS events,
           count(DISTINCT volunteer_id) FILTER (kind = 'participates_in') AS volunteers,
           count(DISTINCT employee_id) FILTER (kind = 'manages') AS managers,
           count(DISTINCT post_id) FILTER (kind = 'updates') AS posts
    FROM links
    LEFT JOIN expenses USING (expense_id)
    GROUP BY ALL
)
SELECT campaign_id, name, coalesce(deposits, 0) AS deposit_count, coalesce(donors, 0) AS donor_count,
       coalesce(received, 0) AS inflow, coalesce(spent, 0) AS outflow,
       coalesce(events, 0) AS event_count, coalesce(volunteers, 0) AS volunteer_count,
       coalesce(managers, 0) AS manager_count, coalesce(posts, 0) AS post_count,
       CASE WHEN inflow > 0 THEN outflow::DOUBLE / inflow::DOUBLE END AS cost_ratio
FROM campaigns
LEFT JOIN given USING (campaign_id)
LEFT JOIN linked USING (campaign_id)
