-- Per search ad group: clicks, clicking users and those who later fired a converter tag.
WITH c AS (
  SELECT c.user_id, c.event_time, k.ad_group FROM ad_clicks c
  LEFT JOIN keyword_lookup k ON c.keyword_id = k.keyword_id WHERE c.keyword_id IS NOT NULL),
conv AS (
  SELECT user_id, event_time FROM site_activities WHERE activity_id IN (
    SELECT activity_id FROM activity_lookup
    WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))),
u AS (
  SELECT DISTINCT c.ad_group, c.user_id,
         EXISTS (SELECT 1 FROM c c2 JOIN conv v ON v.user_id = c2.user_id
                 WHERE c2.user_id = c.user_id AND c2.ad_group IS NOT DISTINCT FROM c.ad_group
                   AND v.event_time > c2.event_time) AS converted
  FROM c WHERE c.user_id IS NOT NULL AND c.user_id <> '0')
SELECT g.ad_group, CAST(g.clicks AS BIGINT) AS clicks,
       CAST((SELECT count(*) FROM u WHERE u.ad_group IS NOT DISTINCT FROM g.ad_group) AS BIGINT) AS users,
       CAST((SELECT count(*) FROM u WHERE u.ad_group IS NOT DISTINCT FROM g.ad_group AND u.converted) AS BIGINT) AS converters
FROM (SELECT ad_group, count(*) AS clicks FROM c GROUP BY ALL) g
