-- Ordered segment pairs of the audience with shared reach, impressions and converters,
-- and the first segment's reach, impressions, frequency and impressions to converters.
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
pairs AS (
  SELECT a.campaign_id AS a_campaign_id, a.campaign AS a_campaign, a.partner AS a_partner, a.tactic AS a_tactic,
         b.campaign_id AS b_campaign_id, b.campaign AS b_campaign, b.partner AS b_partner, b.tactic AS b_tactic,
         CAST(count(DISTINCT a.user_id) AS BIGINT) AS reach_overlap,
         CAST(sum(a.n) + sum(b.n) AS DOUBLE) AS sum_impression_overlap,
         CAST(sum(a.n) AS BIGINT) AS sum_a_impressions,
         CAST(sum(b.n) AS BIGINT) AS sum_b_impressions,
         CAST(sum(a.n) + sum(b.n) AS DOUBLE) / count(DISTINCT a.user_id) AS overlap_frequency,
         CAST(sum(CASE WHEN conv.user_id IS NOT NULL THEN 1 END) AS BIGINT) AS overlap_conversions
  FROM exposure a JOIN exposure b ON a.user_id = b.user_id
  LEFT JOIN conv ON a.user_id = conv.user_id
  GROUP BY ALL),
seg AS (
  SELECT e.campaign_id, e.campaign, e.partner, e.tactic,
         CAST(count(DISTINCT e.user_id) AS BIGINT) AS unique_reach,
         CAST(sum(e.n) AS BIGINT) AS total_impressions,
         sum(e.n) / count(DISTINCT e.user_id) AS frequency,
         CAST(coalesce(sum(CASE WHEN conv.user_id IS NOT NULL THEN e.n END), 0) AS DOUBLE) AS overall_convertor
  FROM exposure e LEFT JOIN conv ON e.user_id = conv.user_id
  GROUP BY ALL)
SELECT p.a_campaign_id, p.b_campaign_id, p.a_campaign, p.b_campaign, p.a_partner, p.b_partner,
       p.a_tactic, p.b_tactic, p.reach_overlap, p.sum_impression_overlap, p.sum_a_impressions,
       p.sum_b_impressions, p.overlap_frequency, p.overlap_conversions,
       s.unique_reach, s.total_impressions, s.frequency, s.overall_convertor
FROM pairs p
LEFT JOIN seg s
  ON p.a_campaign_id IS NOT DISTINCT FROM s.campaign_id
 AND p.a_campaign IS NOT DISTINCT FROM s.campaign
 AND p.a_partner IS NOT DISTINCT FROM s.partner
 AND p.a_tactic IS NOT DISTINCT FROM s.tactic
