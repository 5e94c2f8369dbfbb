SELECT DISTINCT campaign_id, volunteer_id, name, contact_info
FROM links
JOIN volunteers USING (volunteer_id)
WHERE kind = 'participates_in' AND campaign_id IN (SELECT campaign_id FROM requests WHERE kind = 'view_campaign')
