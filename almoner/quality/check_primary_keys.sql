WITH all_keys (table_name, key_1, key_2, is_pair) AS (
    SELECT 'campaigns', campaign_id::VARCHAR, NULL::VARCHAR, false FROM campaigns
    UNION ALL SELECT 'org_events', event_id, NULL, false FROM org_events
    UNION ALL SELECT 'volunteers', volunteer_id, NULL, false FROM volunteers
    UNION ALL SELECT 'members', member_id, NULL, false FROM members
    UNION ALL SELECT 'donors', donor_id, NULL, false FROM donors
    UNION ALL SELECT 'employees', employee_id, NULL, false FROM employees
    UNION ALL SELECT 'website_posts', post_id, NULL, false FROM website_posts
    UNION ALL SELECT 'offices', location, NULL, false FROM offices
    UNION ALL SELECT 'expenses', expense_id, NULL, false FROM expenses
    UNION ALL SELECT 'funds', deposit_id, NULL, false FROM funds
    UNION ALL SELECT kind, campaign_id, event_id, true FROM links WHERE kind = 'holds'
    UNION ALL SELECT kind, campaign_id, volunteer_id, true FROM links WHERE kind = 'participates_in'
    UNION ALL SELECT kind, volunteer_id, event_id, true FROM links WHERE kind = 'scheduled_for'
    UNION ALL SELECT kind, member_id, event_id, true FROM links WHERE kind = 'supports'
    UNION ALL SELECT kind, employee_id, campaign_id, true FROM links WHERE kind = 'manages'
    UNION ALL SELECT kind, campaign_id, post_id, true FROM links WHERE kind = 'updates'
    UNION ALL SELECT kind, employee_id, post_id, true FROM links WHERE kind = 'posts'
    UNION ALL SELECT kind, location, employee_id, true FROM links WHERE kind = 'works_at'
)
SELECT table_name, key_1, key_2,
       if(key_1 IS NULL OR is_pair AND key_2 IS NULL, 'null_key', 'repeated_key') AS rule, count(*) AS row_count
FROM all_keys
GROUP BY ALL
HAVING rule = 'null_key' OR count(*) > 1
