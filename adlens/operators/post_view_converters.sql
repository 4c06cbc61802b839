-- Audience users with a conversion tag 0..1,209,600 whole seconds after one of their exposures.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
enriched AS (
  SELECT i.user_id, i.event_time
  FROM ad_impressions i
  JOIN pl ON i.placement_id = pl.placement_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0'
    AND string_split(pl.placement, '_')[2] = 'PRO'),
tags AS (
  SELECT activity_id FROM activity_lookup
  WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))
SELECT DISTINCT e.user_id
FROM enriched e
JOIN site_activities a ON a.user_id = e.user_id
WHERE a.activity_id IN (SELECT activity_id FROM tags)
  AND epoch_us(a.event_time) // 1000000 - epoch_us(e.event_time) // 1000000 BETWEEN 0 AND 1209600
