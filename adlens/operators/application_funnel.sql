-- Per product: users who started, then submitted, then were approved for an application.
WITH tags AS (
  SELECT activity_id,
         CASE WHEN starts_with(activity, 'Application Start') THEN 'start'
              WHEN starts_with(activity, 'Application Submit') THEN 'submit'
              WHEN starts_with(activity, 'Application Approved') THEN 'approval' END AS stage,
         regexp_extract(activity, ' - ([^ ]*)', 1) AS product
  FROM activity_lookup),
steps AS (
  SELECT a.user_id, t.product, t.stage, a.event_time
  FROM site_activities a JOIN tags t ON a.activity_id = t.activity_id
  WHERE a.user_id IS NOT NULL AND t.stage IS NOT NULL),
st AS (SELECT user_id, product, min(event_time) AS first_start FROM steps WHERE stage = 'start' GROUP BY ALL),
sb AS (SELECT s.user_id, s.product, min(x.event_time) AS first_submit
       FROM st s JOIN steps x ON x.user_id = s.user_id AND x.product = s.product
       WHERE x.stage = 'submit' AND x.event_time >= s.first_start GROUP BY ALL),
ap AS (SELECT DISTINCT b.user_id, b.product FROM sb b JOIN steps x ON x.user_id = b.user_id AND x.product = b.product
       WHERE x.stage = 'approval' AND x.event_time >= b.first_submit)
SELECT st.product, CAST(count(*) AS BIGINT) AS started, CAST(count(sb.user_id) AS BIGINT) AS submitted,
       CAST(count(ap.user_id) AS BIGINT) AS approved
FROM st LEFT JOIN sb ON st.user_id = sb.user_id AND st.product = sb.product
LEFT JOIN ap ON st.user_id = ap.user_id AND st.product = ap.product
GROUP BY ALL
