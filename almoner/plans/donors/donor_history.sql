SELECT deposit_id, donor_id, amount, deposit_date, name AS campaign_name,
       rank() OVER (PARTITION BY donor_id ORDER BY deposit_date DESC NULLS FIRST) AS deposit_rank
FROM funds
JOIN campaigns USING (campaign_id)
WHERE donor_id IN (SELECT donor_id FROM requests WHERE kind = 'view_donor')
