SELECT m.name AS employee_name, c.name AS campaign_name, e.name AS event_name
FROM (SELECT DISTINCT employee_id, campaign_id FROM links WHERE kind = 'manages')
JOIN (SELECT DISTINCT campaign_id, event_id FROM links WHERE kind = 'holds') USING (campaign_id)
JOIN employees m USING (employee_id)
JOIN campaigns c USING (campaign_id)
JOIN org_events e USING (event_id)
