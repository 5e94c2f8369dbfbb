WITH judged AS (
    SELECT request_id, campaign_id,
           if(campaign_id IN (SELECT campaign_id FROM campaigns)
              AND request_id = min(request_id) OVER (PARTITION BY campaign_id), 'deleted', 'not_found') AS status
    FROM (SELECT DISTINCT request_id, campaign_id FROM requests WHERE kind = 'delete_campaign')
), children AS (
    SELECT campaign_id, deposit_id FROM funds UNION ALL BY NAME SELECT campaign_id, kind FROM links
)
SELECT j.request_id, j.campaign_id, j.status,
       count(deposit_id) AS funds_removed,
       count(*) FILTER (kind = 'holds') AS holds_removed,
       count(*) FILTER (kind = 'participates_in') AS participates_in_removed,
       count(*) FILTER (kind = 'updates') AS updates_removed,
       count(*) FILTER (kind = 'manages') AS manages_removed,
       count(*) FILTER (kind = 'incurs') AS incurs_removed
FROM judged j
LEFT JOIN children c ON c.campaign_id = if(j.status = 'deleted', j.campaign_id, NULL)
GROUP BY ALL
