-- Conversions by credited campaign and by campaign of the latest click, else impression, of 14 days.
WITH conv AS (
  SELECT row_number() OVER () AS id, user_id, event_time, campaign_id
  FROM (SELECT DISTINCT * FROM site_activities
        WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0'
          AND activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Application Submit')))),
touch AS (
  SELECT user_id, event_time, campaign_id, 'click' AS kind FROM ad_clicks WHERE advertiser_id = '4410021'
  UNION ALL
  SELECT user_id, event_time, campaign_id, 'impression' FROM ad_impressions WHERE advertiser_id = '4410021'),
ranked AS (
  SELECT c.id, t.kind, t.campaign_id,
         row_number() OVER (PARTITION BY c.id ORDER BY t.kind, t.event_time DESC, t.campaign_id NULLS FIRST) AS r
  FROM conv c JOIN touch t ON c.user_id = t.user_id AND t.event_time < c.event_time
   AND epoch_us(c.event_time) - epoch_us(t.event_time) < 15 * 86400000000)
SELECT c.campaign_id AS credited_campaign_id, coalesce(r.kind, 'none') AS touch_type, r.campaign_id AS touch_campaign_id,
       count(*) AS conversions, count(DISTINCT c.user_id) AS users
FROM conv c LEFT JOIN ranked r ON c.id = r.id AND r.r = 1
GROUP BY ALL
