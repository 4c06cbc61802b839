-- ATL-credited conversions paired with strictly earlier non-ATL, non-house touches.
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
pairs AS (
  SELECT t.user_id, t.interaction_time, t.interaction_type, t.interaction_campaign, t.interaction_site,
         t.interaction_partner, t.measurable_imps, t.viewable_imps, c.conversion_time, c.conversion_type, c.conversion_campaign, c.conversion_site, c.conversion_partner
  FROM touch t JOIN conv c ON t.user_id = c.user_id
  WHERE t.interaction_time < c.conversion_time AND contains(c.conversion_campaign, 'ATL')
    AND t.interaction_campaign IS NOT NULL
    AND NOT contains(t.interaction_campaign, 'ATL') AND NOT contains(t.interaction_campaign, 'HOUSE')),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY user_id, conversion_time ORDER BY
      interaction_type ASC NULLS FIRST, interaction_time DESC, interaction_campaign ASC NULLS FIRST,
      interaction_site ASC NULLS FIRST, interaction_partner ASC NULLS FIRST, measurable_imps ASC NULLS FIRST,
      viewable_imps ASC NULLS FIRST, conversion_type ASC NULLS FIRST, conversion_campaign ASC NULLS FIRST,
      conversion_site ASC NULLS FIRST, conversion_partner ASC NULLS FIRST) AS BIGINT) AS attribution,
    CAST(count(*) OVER (PARTITION BY user_id, conversion_time) AS BIGINT) AS max_interactions,
    CAST((epoch_us(conversion_time) - epoch_us(interaction_time)) // 86400000000 AS BIGINT) AS attribution_window
  FROM pairs),
displaced AS (
  SELECT * FROM (
    SELECT *, min(attribution) OVER (PARTITION BY user_id, conversion_time) AS last_int
    FROM ranked WHERE attribution_window <= 14)
  WHERE attribution = last_int),
dconv AS (SELECT DISTINCT user_id, conversion_time FROM conv),
elig AS (
  SELECT d.user_id, d.conversion_time, t.interaction_time, t.interaction_type, t.interaction_campaign, t.is_click,
         (epoch_us(d.conversion_time) - epoch_us(t.interaction_time)) // 86400000000 AS days,
         (epoch_us(d.conversion_time) - epoch_us(t.interaction_time)) / 86400000000.0 AS gap
  FROM dconv d JOIN touch t ON d.user_id = t.user_id
  WHERE t.interaction_time < d.conversion_time
    AND (epoch_us(d.conversion_time) - epoch_us(t.interaction_time)) // 86400000000 <= 14)
SELECT * FROM pairs
