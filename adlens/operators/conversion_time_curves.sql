-- Share of users converted by each day since their first impression; users without conversion count until the log ends.
WITH f AS (
  SELECT user_id, event_time AS first_seen, campaign_id,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, campaign_id ASC NULLS FIRST) AS rn
  FROM ad_impressions WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0'
  QUALIFY rn = 1),
tags AS (
  SELECT activity_id FROM activity_lookup
  WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved')),
c AS (
  SELECT f.user_id, min(a.event_time) AS first_conversion FROM f JOIN site_activities a ON a.user_id = f.user_id
  WHERE a.event_time >= f.first_seen AND a.activity_id IN (SELECT activity_id FROM tags) GROUP BY ALL),
u AS (
  SELECT f.campaign_id, c.user_id IS NOT NULL AS converted,
         (epoch_us(coalesce(c.first_conversion, o.last)) - epoch_us(f.first_seen)) // 86400000000 AS day
  FROM f LEFT JOIN c ON f.user_id = c.user_id CROSS JOIN (SELECT max(event_time) AS last FROM site_activities) o
  WHERE f.first_seen <= o.last),
d AS (
  SELECT campaign_id, day, count(*) FILTER (converted) AS conversions, count(*) FILTER (NOT converted) AS unfinished
  FROM u GROUP BY ALL),
r AS (
  SELECT a.campaign_id, a.day, a.conversions, a.unfinished, sum(b.conversions + b.unfinished) AS at_risk
  FROM d a JOIN d b ON a.campaign_id IS NOT DISTINCT FROM b.campaign_id AND b.day >= a.day GROUP BY ALL)
SELECT a.campaign_id, CAST(a.day AS BIGINT) AS day, CAST(any_value(a.at_risk) AS BIGINT) AS at_risk,
       CAST(any_value(a.conversions) AS BIGINT) AS conversions, CAST(any_value(a.unfinished) AS BIGINT) AS unfinished,
       1 - product(1 - b.conversions / b.at_risk) AS converted_share
FROM r a JOIN r b ON a.campaign_id IS NOT DISTINCT FROM b.campaign_id AND b.day <= a.day GROUP BY a.campaign_id, a.day
