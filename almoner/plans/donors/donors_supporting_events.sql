SELECT d.donor_id, d.name, count(DISTINCT l.event_id) AS events_supported
FROM donors d
JOIN members m ON m.name = d.name
JOIN links l ON l.kind = 'supports' AND l.member_id = m.member_id
JOIN org_events e ON e.event_id = l.event_id
ANTI JOIN volunteers v ON v.name = d.name
WHERE d.donor_id IN (SELECT donor_id FROM funds JOIN campaigns USING (campaign_id))
GROUP BY ALL
