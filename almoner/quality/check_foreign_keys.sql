WITH orphans (table_name, column_name, missing_key) AS (
    SELECT 'funds', 'campaign_id', campaign_id::VARCHAR FROM funds ANTI JOIN campaigns USING (campaign_id)
    UNION ALL
    SELECT 'funds', 'donor_id', donor_id FROM funds ANTI JOIN donors USING (donor_id)
    UNION ALL
    SELECT kind, 'campaign_id', campaign_id FROM links ANTI JOIN campaigns USING (campaign_id)
    WHERE kind IN ('holds', 'participates_in', 'manages', 'updates', 'incurs')
    UNION ALL
    SELECT kind, 'event_id', event_id FROM links ANTI JOIN org_events USING (event_id)
    WHERE kind IN ('holds', 'scheduled_for', 'supports')
    UNION ALL
    SELECT kind, 'volunteer_id', volunteer_id FROM links ANTI JOIN volunteers USING (volunteer_id)
    WHERE kind IN ('participates_in', 'scheduled_for')
    UNION ALL
    SELECT kind, 'member_id', member_id FROM links ANTI JOIN members USING (member_id)
    WHERE kind = 'supports'
    UNION ALL
    SELECT kind, 'employee_id', employee_id FROM links ANTI JOIN employees USING (employee_id)
    WHERE kind IN ('manages', 'posts', 'works_at', 'incurs')
    UNION ALL
    SELECT kind, 'post_id', post_id FROM links ANTI JOIN website_posts USING (post_id)
    WHERE kind IN ('updates', 'posts')
    UNION ALL
    SELECT kind, 'expense_id', expense_id FROM links ANTI JOIN expenses USING (expense_id)
    WHERE kind = 'incurs'
    UNION ALL
    SELECT kind, 'location', location FROM links ANTI JOIN offices USING (location)
    WHERE kind IN ('works_at', 'incurs')
)
SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
