-- Per audience segment and frequency band (1, 2-3, 4-7, 8+): users, post-view converters, rate.
-- Impressions after a user's first post-view conversion do not count.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
enriched AS (
  SELECT i.user_id, i.campaign_id, c.campaign, i.event_time,
         string_split(pl.placement, '_')[3] AS tactic,
         string_split(pl.placement, '_')[8] AS partner
  FROM ad_impressions i
  JOIN pl ON i.placement_id = pl.placement_id
  LEFT JOIN campaign_lookup c ON i.campaign_id = c.campaign_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0'
    AND string_split(pl.placement, '_')[2] = 'PRO'),
tags AS (
  SELECT activity_id FROM activity_lookup
  WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved')),
conv AS (
  SELECT e.user_id, min(a.event_time) AS converted
  FROM enriched e JOIN site_activities a ON a.user_id = e.user_id
  WHERE a.activity_id IN (SELECT activity_id FROM tags)
    AND epoch_us(a.event_time) // 1000000 - epoch_us(e.event_time) // 1000000 BETWEEN 0 AND 1209600 GROUP BY e.user_id),
exposure AS (
  SELECT e.user_id, e.campaign_id, e.campaign, e.partner, e.tactic, count(*) AS n
  FROM enriched e LEFT JOIN conv ON e.user_id = conv.user_id
  WHERE e.partner IS NOT NULL AND e.partner <> 'NULL' AND (conv.converted IS NULL OR e.event_time <= conv.converted)
  GROUP BY ALL)
SELECT e.campaign_id, e.campaign, e.partner, e.tactic,
       CASE WHEN e.n = 1 THEN '1' WHEN e.n <= 3 THEN '2-3' WHEN e.n <= 7 THEN '4-7' ELSE '8+' END AS frequency_band,
       CAST(count(*) AS BIGINT) AS users, CAST(count(conv.user_id) AS BIGINT) AS converters,
       count(conv.user_id) / count(*) AS conversion_rate
FROM exposure e LEFT JOIN conv ON e.user_id = conv.user_id
GROUP BY ALL
