-- Per audience segment: exact impressions and the distinct users that the sketch estimates.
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
  SELECT DISTINCT e.user_id
  FROM enriched e JOIN site_activities a ON a.user_id = e.user_id
  WHERE a.activity_id IN (SELECT activity_id FROM tags)
    AND epoch_us(a.event_time) // 1000000 - epoch_us(e.event_time) // 1000000 BETWEEN 0 AND 1209600),
exposure AS (
  SELECT user_id, campaign_id, campaign, partner, tactic, count(*) AS n
  FROM enriched WHERE partner IS NOT NULL AND partner <> 'NULL' GROUP BY ALL)
SELECT campaign_id, campaign, partner, tactic, CAST(sum(n) AS BIGINT) AS total_impressions,
       CAST(count(*) AS DOUBLE) AS approx_reach, sum(n) / count(*) AS approx_frequency
FROM exposure GROUP BY ALL
