WITH judged AS (
    SELECT r.*, v.num_participated_in AS counter,
           CASE WHEN v.volunteer_id IS NULL THEN 'unknown_volunteer'
                WHEN (r.campaign_id IN (SELECT campaign_id FROM campaigns)) IS NOT TRUE THEN 'unknown_campaign'
                WHEN request_id > min(request_id) OVER (PARTITION BY r.volunteer_id, r.campaign_id) OR EXISTS (
                    FROM links l
                    WHERE kind = 'participates_in' AND l.volunteer_id = r.volunteer_id AND l.campaign_id = r.campaign_id
                ) THEN 'duplicate'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT request_id, volunteer_id, campaign_id FROM requests WHERE kind = 'enroll_volunteer') r
    LEFT JOIN volunteers v ON v.volunteer_id = r.volunteer_id
), raised AS (
    SELECT request_id, volunteer_id, campaign_id,
           counter + row_number() OVER (PARTITION BY volunteer_id ORDER BY request_id) AS num_participated_in,
           if(num_participated_in >= 3, 'Experienced', 'Beginner') AS tier,
           (num_participated_in > 2147483647) IS TRUE AS overflows
    FROM judged
    WHERE status = 'accepted'
)
SELECT j.request_id, j.volunteer_id, j.campaign_id, if(pair.overflows, 'counter_overflow', status) AS status,
       own.num_participated_in, own.tier
FROM judged j
LEFT JOIN raised pair ON pair.volunteer_id = j.volunteer_id AND pair.campaign_id = j.campaign_id
LEFT JOIN raised own ON own.request_id = j.request_id AND NOT own.overflows
