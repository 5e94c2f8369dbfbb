WITH posts AS (
    SELECT DISTINCT campaign_id, post_id, posted_time::DATE AS posted_on
    FROM links
    JOIN campaigns USING (campaign_id)
    JOIN website_posts USING (post_id)
    WHERE kind = 'updates' AND posted_time IS NOT NULL
), around AS (
    SELECT campaign_id, post_id, amount, deposit_date::DATE - posted_on AS days
    FROM posts
    LEFT JOIN funds USING (campaign_id)
)
SELECT campaign_id, post_id,
       count(*) FILTER (days BETWEEN -7 AND -1) AS deposits_before,
       count(*) FILTER (days BETWEEN 0 AND 6) AS deposits_after,
       coalesce(sum(amount) FILTER (days BETWEEN -7 AND -1), 0) AS total_before,
       coalesce(sum(amount) FILTER (days BETWEEN 0 AND 6), 0) AS total_after,
       total_after - total_before AS lift
FROM around
GROUP BY campaign_id, post_id
