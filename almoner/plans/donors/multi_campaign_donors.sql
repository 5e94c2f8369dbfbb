SELECT DISTINCT d.name AS donor_name, c.name AS donated_campaigns
FROM funds
JOIN donors d USING (donor_id)
JOIN campaigns c USING (campaign_id)
WHERE donor_id IN (SELECT donor_id FROM funds GROUP BY ALL HAVING count(DISTINCT campaign_id) > 1)
