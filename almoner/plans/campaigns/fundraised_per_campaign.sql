SELECT c.name AS campaign_name, sum(e.fundraised_amount) AS total_fundraised
FROM (SELECT DISTINCT campaign_id, event_id FROM links WHERE kind = 'holds')
JOIN campaigns c USING (campaign_id)
JOIN org_events e USING (event_id)
GROUP BY ALL
