-- Per reporting date, advertiser and campaign: impressions, viewability and distinct users.
SELECT event_date, advertiser_id, campaign_id, CAST(count(*) AS BIGINT) AS impressions,
       CAST(coalesce(sum(measurable_imps), 0) AS BIGINT) AS measurable,
       CAST(coalesce(sum(viewable_imps), 0) AS BIGINT) AS viewable,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ad_impressions GROUP BY ALL
