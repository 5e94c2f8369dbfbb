WITH asked AS (
    SELECT DISTINCT lookup_key, regexp_full_match(lookup_key, '[0-9]+') AS is_id
    FROM requests
    WHERE kind = 'view_volunteer'
), found AS (
    SELECT lookup_key, volunteer_id, name FROM asked JOIN volunteers ON volunteer_id = TRY_CAST(lookup_key AS BIGINT)
    WHERE is_id
    UNION ALL
    SELECT lookup_key, volunteer_id, name FROM asked JOIN volunteers ON name = lookup_key
    WHERE NOT is_id
)
SELECT DISTINCT lookup_key, volunteer_id, found.name AS volunteer_name, campaign_id, c.name AS campaign_name
FROM found
JOIN links USING (volunteer_id)
JOIN campaigns c USING (campaign_id)
WHERE kind = 'participates_in'
