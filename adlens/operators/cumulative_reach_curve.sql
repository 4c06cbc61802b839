-- Per campaign and reporting date: impressions and identified users reached so far, and new users.
WITH days AS (SELECT DISTINCT campaign_id, event_date FROM ad_impressions WHERE campaign_id IS NOT NULL),
firsts AS (SELECT campaign_id, user_id, min(event_date) AS first_date FROM ad_impressions
           WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND user_id <> '0' GROUP BY ALL)
SELECT d.campaign_id, d.event_date,
  CAST((SELECT count(*) FROM ad_impressions i WHERE i.campaign_id = d.campaign_id AND i.event_date <= d.event_date) AS BIGINT) AS cum_impressions,
  CAST((SELECT count(*) FROM firsts f WHERE f.campaign_id = d.campaign_id AND f.first_date <= d.event_date) AS BIGINT) AS cum_reach,
  CAST((SELECT count(*) FROM firsts f WHERE f.campaign_id = d.campaign_id AND f.first_date = d.event_date) AS BIGINT) AS new_users
FROM days d
