-- Conversion rate of exposed users by the media kinds they saw.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
exposed AS (
  SELECT user_id FROM ad_impressions
  WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0'
  UNION
  SELECT user_id FROM ad_clicks
  WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0'),
s AS (
  SELECT c.user_id, '[S]' || k.ad_group AS activity, c.event_time
  FROM ad_clicks c LEFT JOIN keyword_lookup k ON c.keyword_id = k.keyword_id
  WHERE c.advertiser_id = '4410021' AND c.user_id IS NOT NULL AND c.user_id <> '0'
    AND c.campaign_id IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))),
dclk AS (
  SELECT c.user_id,
         '[DClk]' || CASE WHEN contains(cl.campaign, 'ATL') THEN 'ATL' WHEN contains(cl.campaign, 'BTL') THEN 'BTL' ELSE 'Other' END || '|' || string_split(pl.placement, '_')[7] || '|' || string_split(pl.placement, '_')[8] AS activity,
         c.event_time
  FROM ad_clicks c
  LEFT JOIN campaign_lookup cl ON c.campaign_id = cl.campaign_id
  LEFT JOIN pl ON c.placement_id = pl.placement_id
  WHERE c.advertiser_id = '4410021' AND c.user_id IS NOT NULL AND c.user_id <> '0'
    AND c.campaign_id IS NOT NULL AND c.campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))),
dimp AS (
  SELECT c.user_id,
         '[DImp]' || CASE WHEN contains(cl.campaign, 'ATL') THEN 'ATL' WHEN contains(cl.campaign, 'BTL') THEN 'BTL' ELSE 'Other' END || '|' || string_split(pl.placement, '_')[7] || '|' || string_split(pl.placement, '_')[8] AS activity,
         c.event_time
  FROM ad_impressions c
  LEFT JOIN campaign_lookup cl ON c.campaign_id = cl.campaign_id
  LEFT JOIN pl ON c.placement_id = pl.placement_id
  WHERE c.advertiser_id = '4410021' AND c.user_id IS NOT NULL AND c.user_id <> '0'
    AND c.campaign_id IS NOT NULL AND c.campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))),
act AS (
  SELECT a.user_id, '[A]' || n.activity || ' | ' || coalesce(a.custom_var, '') AS activity, a.event_time
  FROM site_activities a LEFT JOIN activity_lookup n ON a.activity_id = n.activity_id
  WHERE a.user_id IN (SELECT user_id FROM exposed)),
login AS (
  SELECT a.user_id, epoch_us(a.event_time) // 1000000 AS sec FROM site_activities a
  WHERE a.user_id IS NOT NULL AND a.activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Login'))),
approval AS (
  SELECT a.user_id, epoch_us(a.event_time) // 1000000 AS sec FROM site_activities a
  WHERE a.user_id IS NOT NULL AND a.activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Application Approved'))),
ecm AS (
  SELECT DISTINCT user_id FROM login WHERE user_id NOT IN (SELECT user_id FROM approval)
  UNION
  SELECT DISTINCT l.user_id FROM login l JOIN approval p ON l.user_id = p.user_id AND l.sec < p.sec),
conv AS (
  SELECT DISTINCT user_id FROM site_activities
  WHERE user_id IS NOT NULL AND activity_id IN (SELECT activity_id FROM activity_lookup
    WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))),
journey AS (
  SELECT j.user_id, j.activity, j.event_time,
         CAST(CASE WHEN j.user_id IN (SELECT user_id FROM ecm) THEN 1 ELSE 0 END AS BIGINT) AS ecm,
         CAST(CASE WHEN j.user_id IN (SELECT user_id FROM conv) THEN 1 ELSE 0 END AS BIGINT) AS convertors
  FROM (SELECT * FROM s UNION ALL SELECT * FROM dclk UNION ALL SELECT * FROM dimp UNION ALL SELECT * FROM act) j),
kinds AS (
  SELECT e.user_id,
    EXISTS (SELECT 1 FROM ad_clicks c WHERE c.user_id = e.user_id AND c.advertiser_id = '4410021'
            AND c.campaign_id IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))) AS has_search,
    EXISTS (SELECT 1 FROM ad_clicks c WHERE c.user_id = e.user_id AND c.advertiser_id = '4410021'
            AND c.campaign_id IS NOT NULL AND c.campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))) AS has_display_click,
    EXISTS (SELECT 1 FROM ad_impressions c WHERE c.user_id = e.user_id AND c.advertiser_id = '4410021'
            AND c.campaign_id IS NOT NULL AND c.campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup WHERE contains(campaign, 'Search'))) AS has_display_view
  FROM exposed e)
SELECT has_search, has_display_click, has_display_view, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM conv)) AS BIGINT) AS converters,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM conv)) / count(*) AS rate
FROM kinds GROUP BY ALL
