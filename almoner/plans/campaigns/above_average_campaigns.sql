SELECT name AS campaign_name, cost AS expensive_campaigns
FROM campaigns
QUALIFY cost::DECIMAL(38, 2) * count(cost) OVER () > sum(cost) OVER ()
