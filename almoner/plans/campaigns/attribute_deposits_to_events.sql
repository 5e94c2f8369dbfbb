WITH held AS (
    SELECT l.campaign_id, event_id, e.event_time
    FROM links l
    JOIN org_events e USING (event_id)
    WHERE l.kind = 'holds'
), credited AS (
    SELECT f.campaign_id, h.event_id, f.amount
    FROM funds f
    JOIN campaigns c ON c.campaign_id = f.campaign_id
    LEFT JOIN held h
      ON h.campaign_id = f.campaign_id AND f.deposit_date::DATE - h.event_time::DATE BETWEEN 0 AND 14
    QUALIFY row_number() OVER (PARTITION BY f.deposit_id ORDER BY h.event_time DESC, h.event_id) = 1
)
SELECT campaign_id, event_id, count(*) AS deposit_count, coalesce(sum(amount), 0) AS total
FROM credited
GROUP BY ALL
