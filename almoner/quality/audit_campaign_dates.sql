WITH dated AS (
    SELECT 'event' AS source, event_id AS id, campaign_id, event_time::DATE AS dated_on
    FROM links JOIN org_events USING (event_id) WHERE kind = 'holds'
    UNION
    SELECT 'deposit', deposit_id, campaign_id, deposit_date::DATE FROM funds
    UNION
    SELECT 'expense', expense_id, campaign_id, expense_date::DATE
    FROM links JOIN expenses USING (expense_id) WHERE kind = 'incurs'
)
SELECT c.campaign_id, coalesce(c.end_date < c.start_date, false) AS dates_reversed,
       count(*) FILTER (source = 'event') AS events_outside,
       count(*) FILTER (source = 'deposit') AS deposits_outside,
       count(*) FILTER (source = 'expense') AS expenses_outside
FROM campaigns c
LEFT JOIN dated d ON d.campaign_id = c.campaign_id AND (dated_on < c.start_date::DATE OR dated_on > c.end_date::DATE)
GROUP BY 1, 2
HAVING dates_reversed OR count(source) > 0
