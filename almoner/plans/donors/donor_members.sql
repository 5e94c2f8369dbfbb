SELECT DISTINCT d.name
FROM donors d
SEMI JOIN funds USING (donor_id)
SEMI JOIN members m ON m.name IS NOT DISTINCT FROM d.name
