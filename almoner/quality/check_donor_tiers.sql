SELECT donor_id, tier
FROM donors
WHERE tier NOT IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE')
