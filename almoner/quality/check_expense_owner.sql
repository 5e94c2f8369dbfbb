SELECT expense_id, location, campaign_id, employee_id,
       list_count([location, campaign_id::VARCHAR, employee_id::VARCHAR])::INTEGER AS owner_count
FROM links
WHERE kind = 'incurs' AND owner_count <> 1
