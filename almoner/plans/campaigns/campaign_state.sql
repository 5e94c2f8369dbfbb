WITH rosters AS (
    SELECT campaign_id, list(struct_pack(volunteer_id, name, contact_info) ORDER BY volunteer_id) AS entries
    FROM (SELECT DISTINCT campaign_id, volunteer_id FROM links WHERE kind = 'participates_in')
    JOIN volunteers USING (volunteer_id)
    GROUP BY campaign_id
), agendas AS (
    SELECT campaign_id, list(struct_pack(event_id, name, location, event_time) ORDER BY event_id) AS entries
    FROM (SELECT DISTINCT campaign_id, event_id FROM links WHERE kind = 'holds')
    JOIN org_events USING (event_id)
    GROUP BY campaign_id
)
SELECT campaign_id, name, description, cost, start_date, end_date,
       coalesce(rosters.entries, []) AS volunteers, coalesce(agendas.entries, []) AS events
FROM campaigns
LEFT JOIN rosters USING (campaign_id)
LEFT JOIN agendas USING (campaign_id)
