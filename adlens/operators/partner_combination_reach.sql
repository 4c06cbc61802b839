-- Users of each campaign by the exact set of partners that reached them, with joint and total reach of each set.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
e AS (
  SELECT i.user_id, i.campaign_id, i.event_time, string_split(pl.placement, '_')[8] AS partner
  FROM ad_impressions i JOIN pl ON i.placement_id = pl.placement_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0' AND i.campaign_id IS NOT NULL
    AND string_split(pl.placement, '_')[2] = 'PRO'),
conv AS (
  SELECT DISTINCT e.user_id, e.campaign_id FROM e JOIN site_activities a ON a.user_id = e.user_id
  WHERE a.activity_id IN (SELECT activity_id FROM activity_lookup
      WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))
    AND epoch_us(a.event_time) // 1000000 - epoch_us(e.event_time) // 1000000 BETWEEN 0 AND 1209600),
u AS (
  SELECT user_id, campaign_id, list_sort(list(DISTINCT partner)) AS ps, count(*) AS n
  FROM e WHERE partner IS NOT NULL AND partner <> 'NULL' GROUP BY ALL),
sets AS (SELECT DISTINCT campaign_id, ps FROM u)
SELECT s.campaign_id, any_value(c.campaign) AS campaign, array_to_string(s.ps, '_') AS partners,
       CAST(len(s.ps) AS BIGINT) AS partner_count,
       CAST(count(*) FILTER (u.ps = s.ps) AS BIGINT) AS exact_users,
       CAST(sum(u.n) FILTER (u.ps = s.ps) AS BIGINT) AS impressions,
       CAST(count(conv.user_id) FILTER (u.ps = s.ps) AS BIGINT) AS converters,
       CAST(count(*) FILTER (list_has_all(u.ps, s.ps)) AS BIGINT) AS all_users,
       CAST(count(*) FILTER (list_has_any(u.ps, s.ps)) AS BIGINT) AS any_users
FROM sets s JOIN u ON u.campaign_id = s.campaign_id
LEFT JOIN conv ON conv.user_id = u.user_id AND conv.campaign_id = u.campaign_id
LEFT JOIN campaign_lookup c ON c.campaign_id = s.campaign_id
GROUP BY s.campaign_id, s.ps
