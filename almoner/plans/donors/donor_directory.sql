SELECT donor_id, name, tier
FROM donors
