-- Per ordered pair of audience segments sharing users: each side's reach and the shared reach.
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
  FROM enriched WHERE partner IS NOT NULL AND partner <> 'NULL' GROUP BY ALL),
reach AS (SELECT campaign_id, campaign, partner, tactic, count(*) AS r FROM exposure GROUP BY ALL)
SELECT a.campaign_id AS a_campaign_id, a.campaign AS a_campaign, a.partner AS a_partner, a.tactic AS a_tactic,
       b.campaign_id AS b_campaign_id, b.campaign AS b_campaign, b.partner AS b_partner, b.tactic AS b_tactic,
       CAST(any_value(ra.r) AS BIGINT) AS a_reach, CAST(any_value(rb.r) AS BIGINT) AS b_reach,
       CAST(count(*) AS DOUBLE) AS approx_reach_overlap
FROM exposure a JOIN exposure b ON a.user_id = b.user_id
JOIN reach ra ON ra.campaign_id IS NOT DISTINCT FROM a.campaign_id AND ra.campaign IS NOT DISTINCT FROM a.campaign
 AND ra.partner IS NOT DISTINCT FROM a.partner AND ra.tactic IS NOT DISTINCT FROM a.tactic
JOIN reach rb ON rb.campaign_id IS NOT DISTINCT FROM b.campaign_id AND rb.campaign IS NOT DISTINCT FROM b.campaign
 AND rb.partner IS NOT DISTINCT FROM b.partner AND rb.tactic IS NOT DISTINCT FROM b.tactic
GROUP BY a.campaign_id, a.campaign, a.partner, a.tactic, b.campaign_id, b.campaign, b.partner, b.tactic
