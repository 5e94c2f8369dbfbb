WITH texts (table_name, record_key, column_name, content, max_length) AS (
    SELECT 'campaigns', campaign_id::VARCHAR, 'name', name, 200 FROM campaigns
    UNION ALL SELECT 'org_events', event_id, 'name', name, 200 FROM org_events
    UNION ALL SELECT 'org_events', event_id, 'location', location, 100 FROM org_events
    UNION ALL SELECT 'volunteers', volunteer_id, 'name', name, 200 FROM volunteers
    UNION ALL SELECT 'volunteers', volunteer_id, 'tier', tier, 50 FROM volunteers
    UNION ALL SELECT 'volunteers', volunteer_id, 'contact_info', contact_info, 50 FROM volunteers
    UNION ALL SELECT 'members', member_id, 'name', name, 200 FROM members
    UNION ALL SELECT 'members', member_id, 'contact_info', contact_info, 50 FROM members
    UNION ALL SELECT 'donors', donor_id, 'name', name, 200 FROM donors
    UNION ALL SELECT 'donors', donor_id, 'contact_info', contact_info, 50 FROM donors
    UNION ALL SELECT 'donors', donor_id, 'tier', tier, 50 FROM donors
    UNION ALL SELECT 'employees', employee_id, 'name', name, 200 FROM employees
    UNION ALL SELECT 'offices', location, 'location', location, 100 FROM offices
    UNION ALL SELECT 'offices', location, 'office_phone', office_phone, 14 FROM offices
    UNION ALL SELECT 'expenses', expense_id, 'expense_type', expense_type, 75 FROM expenses
    UNION ALL SELECT 'funds', deposit_id, 'payment_method', payment_method, 150 FROM funds
)
SELECT table_name, record_key, column_name, length(content)::INTEGER AS length, max_length
FROM texts
WHERE length(content) > max_length
