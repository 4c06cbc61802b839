-- Verbatim re-delivered rows per event log and reporting date.
SELECT 'ad_impressions' AS log, event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ad_impressions d WHERE d.event_date = x.event_date)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_impressions d WHERE d.event_date = x.event_date)) AS BIGINT) AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_impressions d WHERE d.event_date = x.event_date))) / count(*) AS repeat_share
FROM ad_impressions x GROUP BY event_date
UNION ALL
SELECT 'ad_clicks', event_date, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_clicks d WHERE d.event_date = x.event_date)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_clicks d WHERE d.event_date = x.event_date)),
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_clicks d WHERE d.event_date = x.event_date))) / count(*)
FROM ad_clicks x GROUP BY event_date
UNION ALL
SELECT 'site_activities', event_date, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM site_activities d WHERE d.event_date = x.event_date)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_activities d WHERE d.event_date = x.event_date)),
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_activities d WHERE d.event_date = x.event_date))) / count(*)
FROM site_activities x GROUP BY event_date
