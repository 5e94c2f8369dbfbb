SELECT name AS volunteer_name, num_participated_in AS num_campaigns_participated_in
FROM volunteers
ORDER BY 2 DESC NULLS FIRST
