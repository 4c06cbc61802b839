-- Users with an application started and neither submitted nor approved since.
WITH tag AS (
  SELECT DISTINCT activity_id, activity LIKE 'Application Start - %' AS is_start,
         regexp_extract(activity, '^Application (?:Start|Submit|Approved) - ([^ ]*)', 1) AS product
  FROM activity_lookup WHERE regexp_matches(activity, '^Application (?:Start|Submit|Approved) - ')),
step AS (
  SELECT a.user_id, tag.product, tag.is_start, a.event_time FROM site_activities a JOIN tag USING (activity_id)
  WHERE a.user_id IS NOT NULL AND a.user_id <> '0'),
started AS (
  SELECT user_id, product, min(event_time) AS first_start, max(event_time) AS last_start
  FROM step WHERE is_start AND event_time IS NOT NULL GROUP BY ALL)
SELECT s.user_id, s.product, s.first_start, s.last_start,
       s.user_id IN (SELECT user_id FROM ad_impressions WHERE advertiser_id = '4410021' AND user_id IS NOT NULL
                     UNION SELECT user_id FROM ad_clicks WHERE advertiser_id = '4410021' AND user_id IS NOT NULL) AS reachable
FROM started s
WHERE NOT EXISTS (SELECT 1 FROM step d WHERE NOT d.is_start AND d.user_id = s.user_id AND d.product = s.product
                  AND d.event_time >= s.last_start)
