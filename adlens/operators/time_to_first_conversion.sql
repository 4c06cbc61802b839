-- Per campaign of first exposure: users, converters and mean hours to the first converter tag.
WITH f AS (
  SELECT user_id, event_time AS first_seen, campaign_id,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, campaign_id ASC NULLS FIRST) AS rn
  FROM ad_impressions WHERE advertiser_id = '4410021' AND user_id IS NOT NULL AND user_id <> '0'
  QUALIFY rn = 1),
c AS (
  SELECT f.user_id, min(a.event_time) AS first_conversion
  FROM f JOIN site_activities a ON a.user_id = f.user_id
  WHERE a.event_time >= f.first_seen AND a.activity_id IN (
    SELECT activity_id FROM activity_lookup
    WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved'))
  GROUP BY ALL)
SELECT f.campaign_id, CAST(count(*) AS BIGINT) AS users, CAST(count(c.first_conversion) AS BIGINT) AS converters,
       avg((epoch_us(c.first_conversion) - epoch_us(f.first_seen)) / 3600000000.0) AS mean_hours
FROM f LEFT JOIN c ON f.user_id = c.user_id GROUP BY ALL
