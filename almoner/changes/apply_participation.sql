WITH counted AS (
    SELECT volunteer_id, num_participated_in AS counter, count(DISTINCT campaign_id) AS new_enrollments
    FROM volunteers
    LEFT JOIN (FROM links SEMI JOIN campaigns USING (campaign_id) WHERE kind = 'participates_in') USING (volunteer_id)
    GROUP BY ALL
)
SELECT volunteer_id, new_enrollments, counter + new_enrollments AS num_participated_in,
       if(num_participated_in >= 3, 'Experienced', 'Beginner') AS tier,
       (counter < 3 AND num_participated_in >= 3) IS TRUE AS promoted
FROM counted
