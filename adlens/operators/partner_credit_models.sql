-- Conversions per partner: the ad server's credit beside five rules over the touches of 14 days.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
conv AS (
  SELECT a.user_id, a.event_time AS conversion_time, a.event_sub_type AS conversion_type,
         c.campaign AS conversion_campaign, a.site_id AS conversion_site,
         string_split(pl.placement, '_')[8] AS conversion_partner
  FROM site_activities a
  LEFT JOIN campaign_lookup c ON a.campaign_id = c.campaign_id
  LEFT JOIN pl ON a.placement_id = pl.placement_id
  WHERE a.advertiser_id = '4410021' AND a.user_id IS NOT NULL AND a.user_id <> '0'
    AND a.event_sub_type IS NOT NULL AND a.event_sub_type <> 'null'
    AND a.activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Application Submit'))),
touch AS (
  SELECT i.user_id, i.event_time AS interaction_time, i.event_sub_type AS interaction_type,
         c.campaign AS interaction_campaign, i.site_id AS interaction_site,
         string_split(pl.placement, '_')[8] AS interaction_partner,
         i.measurable_imps, i.viewable_imps, false AS is_click
  FROM ad_impressions i
  LEFT JOIN campaign_lookup c ON i.campaign_id = c.campaign_id
  LEFT JOIN pl ON i.placement_id = pl.placement_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IN (SELECT user_id FROM conv)
  UNION ALL
  SELECT k.user_id, k.event_time, k.event_sub_type, c.campaign, k.site_id,
         string_split(pl.placement, '_')[8], CAST(1 AS BIGINT), CAST(1 AS BIGINT), true
  FROM ad_clicks k
  LEFT JOIN campaign_lookup c ON k.campaign_id = c.campaign_id
  LEFT JOIN pl ON k.placement_id = pl.placement_id
  WHERE k.advertiser_id = '4410021' AND k.user_id IN (SELECT user_id FROM conv)),
elig AS (
  SELECT d.user_id, d.conversion_time, t.*  EXCLUDE (user_id),
         (epoch_us(d.conversion_time) - epoch_us(t.interaction_time)) / 86400000000.0 AS gap
  FROM (SELECT DISTINCT user_id, conversion_time FROM conv) d JOIN touch t ON d.user_id = t.user_id
  WHERE t.interaction_time < d.conversion_time
    AND (epoch_us(d.conversion_time) - epoch_us(t.interaction_time)) // 86400000000 <= 14),
placed AS (
  SELECT *, count(*) OVER c AS k, pow(2, -gap / 7) / sum(pow(2, -gap / 7)) OVER c AS decayed,
    row_number() OVER (PARTITION BY user_id, conversion_time ORDER BY interaction_time,
      interaction_type NULLS FIRST, interaction_campaign NULLS FIRST, interaction_partner NULLS FIRST) AS i,
    row_number() OVER (PARTITION BY user_id, conversion_time ORDER BY is_click DESC, interaction_time DESC,
      interaction_campaign NULLS FIRST, interaction_partner NULLS FIRST) AS recency
  FROM elig WINDOW c AS (PARTITION BY user_id, conversion_time)),
credit AS (
  SELECT interaction_partner AS partner, 0.0::DOUBLE AS server_credit, (recency = 1)::INT::DOUBLE AS last_touch,
         (i = 1)::INT::DOUBLE AS first_touch, 1.0::DOUBLE / k AS linear, decayed AS time_decay,
         CASE WHEN k <= 2 THEN 1.0::DOUBLE / k WHEN i IN (1, k) THEN 0.4 ELSE 0.2::DOUBLE / (k - 2) END AS position_based
  FROM placed
  UNION ALL
  SELECT conversion_partner, 1.0::DOUBLE / count(*) OVER (PARTITION BY user_id, conversion_time), 0, 0, 0, 0, 0
  FROM conv WHERE (user_id, conversion_time) IN (SELECT (user_id, conversion_time) FROM elig))
SELECT partner, sum(server_credit) AS server_credit, sum(last_touch) AS last_touch, sum(first_touch) AS first_touch,
       sum(linear) AS linear, sum(time_decay) AS time_decay, sum(position_based) AS position_based
FROM credit GROUP BY partner
