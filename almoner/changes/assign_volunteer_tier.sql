SELECT volunteer_id, num_participated_in, earned AS tier, stored IS DISTINCT FROM earned AS tier_changed
FROM (SELECT *, tier AS stored, if(num_participated_in >= 3, 'Experienced', 'Beginner') AS earned FROM volunteers)
