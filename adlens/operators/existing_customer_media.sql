-- Monthly media per campaign, its part for existing customers, and converters among the others.
WITH act AS (
  SELECT DISTINCT a.user_id, a.event_date, CAST(date_trunc('month', a.event_date) AS DATE) AS month,
         epoch_us(a.event_time) // 1000000 AS sec, n.activity
  FROM site_activities a JOIN activity_lookup n USING (activity_id) WHERE a.user_id IS NOT NULL),
login AS (SELECT * FROM act WHERE starts_with(activity, 'Login')),
approval AS (SELECT * FROM act WHERE starts_with(activity, 'Application Approved')),
existing AS (
  SELECT DISTINCT user_id, month FROM login l
  WHERE NOT EXISTS (SELECT 1 FROM approval p WHERE p.user_id = l.user_id AND p.month = l.month)
     OR EXISTS (SELECT 1 FROM approval p WHERE p.user_id = l.user_id AND p.month = l.month AND l.sec < p.sec)),
media AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, campaign_id, user_id, is_click
  FROM (SELECT event_date, campaign_id, user_id, advertiser_id, 0 AS is_click FROM ad_impressions
        UNION ALL SELECT event_date, campaign_id, user_id, advertiser_id, 1 FROM ad_clicks)
  WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0' AND campaign_id IS NOT NULL),
per_user AS (
  SELECT m.month, m.campaign_id, m.user_id, sum(1 - is_click) AS i, sum(is_click) AS c,
         EXISTS (SELECT 1 FROM existing e WHERE e.user_id = m.user_id AND e.month = m.month) AS old,
         EXISTS (SELECT 1 FROM act a WHERE a.user_id = m.user_id AND a.event_date >= m.month
                 AND a.event_date <= last_day(m.month) + 15
                 AND (starts_with(a.activity, 'Application Submit') OR starts_with(a.activity, 'Application Approved'))) AS conv
  FROM media m GROUP BY m.month, m.campaign_id, m.user_id)
SELECT month, u.campaign_id, any_value(c.campaign) AS campaign, CAST(sum(i) AS BIGINT) AS impressions,
       CAST(sum(u.c) AS BIGINT) AS clicks, count(*) AS users, count(*) FILTER (old) AS existing_users,
       CAST(coalesce(sum(i) FILTER (old), 0) AS BIGINT) AS existing_impressions,
       CAST(coalesce(sum(u.c) FILTER (old), 0) AS BIGINT) AS existing_clicks, count(*) FILTER (NOT old AND conv) AS new_converters
FROM per_user u LEFT JOIN (SELECT DISTINCT campaign_id, campaign FROM campaign_lookup) c ON u.campaign_id = c.campaign_id
GROUP BY month, u.campaign_id
