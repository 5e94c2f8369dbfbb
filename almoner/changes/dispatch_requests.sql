SELECT if(kind IN ('create_campaign', 'setup_register', 'setup_enroll', 'setup_event', 'setup_schedule', 'add_event',
                   'register_volunteer', 'save_volunteer', 'enroll_volunteer', 'schedule_volunteer', 'add_expense',
                   'add_donation', 'delete_campaign', 'delete_event', 'delete_volunteer', 'delete_donor',
                   'delete_member', 'renumber_campaign', 'renumber_volunteer', 'view_campaign', 'view_donor',
                   'view_volunteer', 'run_report'), kind, 'invalid_choice') AS route,
       count(*) AS rows_received, count(DISTINCT request_id) AS request_count,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM requests
GROUP BY ALL
