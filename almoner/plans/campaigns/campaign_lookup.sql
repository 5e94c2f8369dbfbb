SELECT DISTINCT r.request_id, r.campaign_id, c.campaign_id IS NOT NULL AS found,
       c.name, c.description, c.cost, c.start_date, c.end_date
FROM requests r
LEFT JOIN campaigns c ON c.campaign_id = r.campaign_id
WHERE r.kind = 'view_campaign'
