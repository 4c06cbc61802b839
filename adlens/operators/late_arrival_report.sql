-- Rows per log by days between the reporting date and the UTC-5 date of the event time.
SELECT 'ad_impressions' AS log, CAST(event_date - CAST(event_time - INTERVAL 5 HOUR AS DATE) AS BIGINT) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows FROM ad_impressions GROUP BY ALL
UNION ALL
SELECT 'ad_clicks', CAST(event_date - CAST(event_time - INTERVAL 5 HOUR AS DATE) AS BIGINT), count(*) FROM ad_clicks GROUP BY ALL
UNION ALL
SELECT 'site_activities', CAST(event_date - CAST(event_time - INTERVAL 5 HOUR AS DATE) AS BIGINT), count(*) FROM site_activities GROUP BY ALL
