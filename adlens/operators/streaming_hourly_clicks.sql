-- Clicks per campaign per UTC hour.
SELECT date_trunc('hour', event_time) AS window_start, campaign_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(keyword_id) AS BIGINT) AS search_clicks
FROM ad_clicks GROUP BY ALL
