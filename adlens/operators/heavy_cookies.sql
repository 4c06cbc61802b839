-- The 100 identified cookies with the most impressions, with their clicks and activities.
WITH u AS (
  SELECT user_id, count(*) AS impressions, count(DISTINCT event_date) AS active_days
  FROM ad_impressions WHERE user_id IS NOT NULL AND user_id <> '0' GROUP BY ALL),
top AS (SELECT *, row_number() OVER (ORDER BY impressions DESC, user_id ASC) AS rank FROM u QUALIFY rank <= 100)
SELECT t.user_id, CAST(t.rank AS BIGINT) AS rank, CAST(t.impressions AS BIGINT) AS impressions,
       CAST((SELECT count(*) FROM ad_clicks c WHERE c.user_id = t.user_id) AS BIGINT) AS clicks,
       CAST((SELECT count(*) FROM site_activities a WHERE a.user_id = t.user_id) AS BIGINT) AS activities,
       CAST(t.active_days AS BIGINT) AS active_days
FROM top t
