SELECT name AS campaign_name, (epoch_us(end_date) - epoch_us(start_date)) // 86400000000 AS campaign_duration
FROM campaigns
