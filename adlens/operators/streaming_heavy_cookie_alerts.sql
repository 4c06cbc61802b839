-- Cookies with at least 200 impressions on one reporting date.
SELECT user_id, event_date, CAST(count(*) AS BIGINT) AS impressions, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM ad_impressions WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 200
