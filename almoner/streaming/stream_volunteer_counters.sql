WITH new_pairs AS (
    SELECT volunteer_id, campaign_id FROM requests WHERE kind = 'enroll_volunteer'
    EXCEPT
    SELECT volunteer_id, campaign_id FROM links WHERE kind = 'participates_in'
)
SELECT volunteer_id, count(*) AS new_enrollments, v.num_participated_in + count(*) AS num_participated_in,
       if(v.num_participated_in + count(*) >= 3, 'Experienced', 'Beginner') AS tier
FROM new_pairs
JOIN volunteers v USING (volunteer_id)
SEMI JOIN campaigns USING (campaign_id)
GROUP BY volunteer_id, v.num_participated_in
