-- Rows per event log and reporting date, every row counted.
SELECT 'ad_impressions' AS log, event_date, CAST(count(*) AS BIGINT) AS rows FROM ad_impressions GROUP BY ALL
UNION ALL SELECT 'ad_clicks', event_date, count(*) FROM ad_clicks GROUP BY ALL
UNION ALL SELECT 'site_activities', event_date, count(*) FROM site_activities GROUP BY ALL
