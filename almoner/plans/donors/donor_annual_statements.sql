SELECT donor_id, year(deposit_date)::INTEGER AS statement_year, name,
       count(*) AS deposit_count, count(DISTINCT campaign_id) AS campaign_count,
       sum(greatest(amount, 0)) AS total_given, sum(greatest(-amount, 0)) AS total_returned, sum(amount) AS net_given,
       min(deposit_date) AS first_deposit, max(deposit_date) AS last_deposit
FROM funds
JOIN donors USING (donor_id)
WHERE deposit_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
