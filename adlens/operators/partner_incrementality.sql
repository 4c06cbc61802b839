-- Each partner's users against users it never reached with equally many ads in the campaign tier.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
cl AS (SELECT DISTINCT campaign_id, campaign FROM campaign_lookup),
imp AS (
  SELECT i.user_id, i.event_time, string_split(pl.placement, '_')[8] AS partner,
         CASE WHEN contains(cl.campaign, 'ATL') THEN 'ATL' WHEN contains(cl.campaign, 'BTL') THEN 'BTL' ELSE 'Other' END AS tier
  FROM ad_impressions i LEFT JOIN cl ON i.campaign_id = cl.campaign_id LEFT JOIN pl ON i.placement_id = pl.placement_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0' AND i.campaign_id IS NOT NULL
    AND NOT coalesce(contains(cl.campaign, 'Search'), false)),
conv AS (
  SELECT user_id, event_time FROM site_activities WHERE activity_id IN (SELECT activity_id FROM activity_lookup
    WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))),
hit AS (
  SELECT DISTINCT i.user_id, i.tier FROM imp i JOIN conv c ON i.user_id = c.user_id
   AND epoch_us(c.event_time) // 1000000 - epoch_us(i.event_time) // 1000000 BETWEEN 0 AND 1209600),
u AS (
  SELECT i.user_id, i.tier, count(*) AS ads, CAST(any_value(h.user_id) IS NOT NULL AS INT) AS conv
  FROM imp i LEFT JOIN hit h ON i.user_id = h.user_id AND i.tier = h.tier GROUP BY i.user_id, i.tier),
reached AS (SELECT DISTINCT user_id, tier, partner FROM imp WHERE partner IS NOT NULL AND partner <> 'NULL'),
side AS (
  SELECT p.tier, p.partner, u.ads, u.conv, r.user_id IS NOT NULL AS exposed
  FROM (SELECT DISTINCT tier, partner FROM reached) p JOIN u ON u.tier = p.tier
  LEFT JOIN reached r ON r.user_id = u.user_id AND r.tier = p.tier AND r.partner = p.partner),
level AS (
  SELECT tier, partner, ads, count(*) FILTER (exposed) AS e, count(*) FILTER (NOT exposed) AS k,
         coalesce(sum(conv) FILTER (exposed), 0) AS ec, coalesce(sum(conv) FILTER (NOT exposed), 0) AS kc
  FROM side GROUP BY tier, partner, ads),
total AS (
  SELECT tier, partner, CAST(sum(e) AS BIGINT) AS exposed_users, CAST(coalesce(sum(e) FILTER (k > 0), 0) AS BIGINT) AS matched_users,
         CAST(coalesce(sum(k) FILTER (e > 0), 0) AS BIGINT) AS control_users,
         CAST(coalesce(sum(ec) FILTER (k > 0), 0) AS BIGINT) AS matched_converters,
         coalesce(sum(e * kc / k) FILTER (k > 0), 0.0) AS expected_converters
  FROM level GROUP BY tier, partner)
SELECT *, CASE WHEN expected_converters > 0 THEN matched_converters / expected_converters END AS lift FROM total
