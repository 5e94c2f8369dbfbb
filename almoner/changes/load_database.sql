WITH good_campaigns AS (
    SELECT campaign_id FROM campaigns WHERE (length(name) > 200) IS NOT TRUE
), good_events AS (
    SELECT event_id FROM org_events WHERE (length(name) > 200 OR length(location) > 100) IS NOT TRUE
), good_volunteers AS (
    SELECT volunteer_id FROM volunteers
    WHERE (length(name) > 200 OR length(tier) > 50 OR length(contact_info) > 50) IS NOT TRUE
), good_members AS (
    SELECT member_id FROM members WHERE (length(name) > 200 OR length(contact_info) > 50) IS NOT TRUE
), good_donors AS (
    SELECT donor_id FROM donors
    WHERE (length(name) > 200 OR length(contact_info) > 50 OR tier NOT IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE'))
          IS NOT TRUE
), good_employees AS (
    SELECT employee_id FROM employees WHERE (length(name) > 200) IS NOT TRUE
), good_offices AS (
    SELECT location FROM offices WHERE (length(location) > 100 OR office_phone NOT LIKE '___-___-____') IS NOT TRUE
), good_expenses AS (
    SELECT expense_id FROM expenses WHERE (length(expense_type) > 75) IS NOT TRUE
), checked AS (
    SELECT *, campaign_id IN (FROM good_campaigns) AS has_campaign, event_id IN (FROM good_events) AS has_event,
           volunteer_id IN (FROM good_volunteers) AS has_volunteer, member_id IN (FROM good_members) AS has_member,
           employee_id IN (FROM good_employees) AS has_employee, location IN (FROM good_offices) AS has_office,
           post_id IN (SELECT post_id FROM website_posts) AS has_post,
           expense_id IN (FROM good_expenses) AS has_expense
    FROM links
), tallies (table_name, rows_read, rows_loaded) AS (
    SELECT 'campaigns', count(*), (SELECT count(*) FROM good_campaigns) FROM campaigns
    UNION ALL SELECT 'org_events', count(*), (SELECT count(*) FROM good_events) FROM org_events
    UNION ALL SELECT 'volunteers', count(*), (SELECT count(*) FROM good_volunteers) FROM volunteers
    UNION ALL SELECT 'members', count(*), (SELECT count(*) FROM good_members) FROM members
    UNION ALL SELECT 'donors', count(*), (SELECT count(*) FROM good_donors) FROM donors
    UNION ALL SELECT 'employees', count(*), (SELECT count(*) FROM good_employees) FROM employees
    UNION ALL SELECT 'offices', count(*), (SELECT count(*) FROM good_offices) FROM offices
    UNION ALL SELECT 'website_posts', count(*), count(*) FROM website_posts
    UNION ALL SELECT 'expenses', count(*), (SELECT count(*) FROM good_expenses) FROM expenses
    UNION ALL
    SELECT 'funds', count(*),
           count(*) FILTER ((length(payment_method) > 150) IS NOT TRUE
                            AND (campaign_id IS NULL OR campaign_id IN (FROM good_campaigns))
                            AND (donor_id IS NULL OR donor_id IN (FROM good_donors)))
    FROM funds
    UNION ALL
    SELECT 'holds', count(*),
           count(DISTINCT (campaign_id, event_id)) FILTER (has_campaign AND has_event)
    FROM checked WHERE kind = 'holds'
    UNION ALL
    SELECT 'participates_in', count(*),
           count(DISTINCT (campaign_id, volunteer_id)) FILTER (has_campaign AND has_volunteer)
    FROM checked WHERE kind = 'participates_in'
    UNION ALL
    SELECT 'scheduled_for', count(*),
           count(DISTINCT (volunteer_id, event_id)) FILTER (has_volunteer AND has_event)
    FROM checked WHERE kind = 'scheduled_for'
    UNION ALL
    SELECT 'supports', count(*),
           count(DISTINCT (member_id, event_id)) FILTER (has_member AND has_event)
    FROM checked WHERE kind = 'supports'
    UNION ALL
    SELECT 'manages', count(*),
           count(DISTINCT (employee_id, campaign_id)) FILTER (has_employee AND has_campaign)
    FROM checked WHERE kind = 'manages'
    UNION ALL
    SELECT 'updates', count(*),
           count(DISTINCT (campaign_id, post_id)) FILTER (has_campaign AND has_post)
    FROM checked WHERE kind = 'updates'
    UNION ALL
    SELECT 'posts', count(*),
           count(DISTINCT (employee_id, post_id)) FILTER (has_employee AND has_post)
    FROM checked WHERE kind = 'posts'
    UNION ALL
    SELECT 'works_at', count(*),
           count(DISTINCT (location, employee_id)) FILTER (has_office AND has_employee)
    FROM checked WHERE kind = 'works_at'
    UNION ALL
    SELECT 'incurs', count(*),
           count(*) FILTER (list_count([location, campaign_id::VARCHAR, employee_id::VARCHAR]) = 1
                            AND (has_office OR has_campaign OR has_employee) AND (expense_id IS NULL OR has_expense))
    FROM checked WHERE kind = 'incurs'
)
SELECT *, rows_read - rows_loaded AS rows_refused
FROM tallies
