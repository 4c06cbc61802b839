-- Per publisher site of the ad logs: impressions, clicks, viewability, reach, credited activities.
WITH s AS (SELECT site_id FROM ad_impressions UNION SELECT site_id FROM ad_clicks),
i AS (SELECT site_id, count(*) AS impressions, coalesce(sum(viewable_imps), 0) AS viewable,
             count(DISTINCT CASE WHEN user_id <> '0' THEN user_id END) AS reach
      FROM ad_impressions GROUP BY ALL),
c AS (SELECT site_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
a AS (SELECT site_id, count(*) AS n FROM site_activities WHERE site_id <> '0' GROUP BY ALL)
SELECT s.site_id, CAST(coalesce(i.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(i.viewable, 0) AS BIGINT) AS viewable, CAST(coalesce(i.reach, 0) AS BIGINT) AS reach,
       CAST(coalesce(a.n, 0) AS BIGINT) AS credited_activities
FROM s
LEFT JOIN i ON s.site_id IS NOT DISTINCT FROM i.site_id
LEFT JOIN c ON s.site_id IS NOT DISTINCT FROM c.site_id
LEFT JOIN a ON s.site_id = a.site_id
