SELECT any_value(name) AS campaign_name, count(DISTINCT volunteer_id) AS volunteer_count
FROM links
JOIN campaigns USING (campaign_id)
WHERE kind = 'participates_in' AND volunteer_id IS NOT NULL
GROUP BY campaign_id
