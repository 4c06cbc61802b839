-- Clicks divided by impressions per placement that served an impression.
WITH i AS (SELECT placement_id, count(*) AS impressions FROM ad_impressions GROUP BY ALL),
c AS (SELECT placement_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT i.placement_id, CAST(i.impressions AS BIGINT) AS impressions, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks,
       coalesce(c.clicks, 0) / i.impressions AS ctr
FROM i LEFT JOIN c ON i.placement_id IS NOT DISTINCT FROM c.placement_id
