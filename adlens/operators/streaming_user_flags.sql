-- Per user with any activity: existing-customer and converter flags.
WITH login AS (
  SELECT user_id, epoch_us(event_time) // 1000000 AS sec FROM site_activities
  WHERE user_id IS NOT NULL AND activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Login'))),
approval AS (
  SELECT user_id, epoch_us(event_time) // 1000000 AS sec FROM site_activities
  WHERE user_id IS NOT NULL AND activity_id IN (SELECT activity_id FROM activity_lookup WHERE starts_with(activity, 'Application Approved'))),
ecm AS (
  SELECT user_id FROM login WHERE user_id NOT IN (SELECT user_id FROM approval)
  UNION SELECT l.user_id FROM login l JOIN approval p ON l.user_id = p.user_id AND l.sec < p.sec),
conv AS (
  SELECT user_id FROM site_activities WHERE activity_id IN (SELECT activity_id FROM activity_lookup
    WHERE starts_with(activity, 'Application Submit') OR starts_with(activity, 'Application Approved')))
SELECT u.user_id,
       CAST(CASE WHEN u.user_id IN (SELECT user_id FROM ecm) THEN 1 ELSE 0 END AS BIGINT) AS ecm,
       CAST(CASE WHEN u.user_id IN (SELECT user_id FROM conv) THEN 1 ELSE 0 END AS BIGINT) AS convertors
FROM (SELECT DISTINCT user_id FROM site_activities WHERE user_id IS NOT NULL) u
