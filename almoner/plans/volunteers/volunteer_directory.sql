SELECT volunteer_id, name, contact_info
FROM volunteers
