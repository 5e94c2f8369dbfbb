WITH asked AS (
    SELECT DISTINCT request_id, kind, if(kind = 'renumber_campaign', campaign_id, volunteer_id) AS old_id,
           if(kind = 'renumber_campaign', new_campaign_id, new_volunteer_id) AS new_id
    FROM requests
    WHERE kind IN ('renumber_campaign', 'renumber_volunteer')
), records (kind, id, link_rows, has_money) AS (
    SELECT 'renumber_campaign', campaign_id,
           count(*) FILTER (kind IN ('holds', 'participates_in', 'updates', 'manages')),
           count(*) FILTER (kind = 'incurs') > 0 OR campaign_id IN (SELECT campaign_id FROM funds)
    FROM campaigns LEFT JOIN links USING (campaign_id) GROUP BY campaign_id
    UNION ALL
    SELECT 'renumber_volunteer', volunteer_id, count(*) FILTER (kind IN ('participates_in', 'scheduled_for')), false
    FROM volunteers LEFT JOIN links USING (volunteer_id) GROUP BY volunteer_id
), screened AS (
    SELECT a.*, moving.link_rows,
           CASE WHEN moving.id IS NULL THEN 'not_found'
                WHEN a.new_id IS NULL OR occupant.id IS NOT NULL THEN 'bad_new_id'
                WHEN moving.has_money THEN 'blocked' END AS refusal
    FROM asked a
    LEFT JOIN records moving ON moving.kind = a.kind AND moving.id = a.old_id
    LEFT JOIN records occupant ON occupant.kind = a.kind AND occupant.id = a.new_id
), judged AS (
    SELECT *, coalesce(refusal, if(EXISTS (
               FROM screened rival
               WHERE rival.refusal IS NULL AND rival.kind = s.kind AND rival.request_id < s.request_id
                 AND (rival.old_id = s.old_id OR rival.new_id = s.new_id)
           ), 'conflict', 'accepted')) AS status
    FROM screened s
)
SELECT request_id, kind, old_id, new_id, status, if(status = 'accepted', link_rows, 0) AS links_rewritten
FROM judged
