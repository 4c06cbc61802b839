-- Daily delivery per advertiser and campaign: impressions, clicks, viewability, reach, conversions.
WITH keys AS (
  SELECT event_date, advertiser_id, campaign_id FROM ad_impressions
  UNION SELECT event_date, advertiser_id, campaign_id FROM ad_clicks
  UNION SELECT event_date, advertiser_id, campaign_id FROM site_activities WHERE campaign_id IS DISTINCT FROM '0'),
i AS (
  SELECT event_date, advertiser_id, campaign_id, count(*) AS impressions,
         coalesce(sum(measurable_imps), 0) AS measurable, coalesce(sum(viewable_imps), 0) AS viewable,
         count(DISTINCT CASE WHEN user_id <> '0' THEN user_id END) AS reach
  FROM ad_impressions GROUP BY ALL),
c AS (SELECT event_date, advertiser_id, campaign_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
a AS (SELECT event_date, advertiser_id, campaign_id, count(*) AS conversions FROM site_activities
      WHERE campaign_id IS DISTINCT FROM '0' GROUP BY ALL)
SELECT k.event_date, k.advertiser_id, k.campaign_id, cl.campaign,
       CAST(coalesce(i.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(i.measurable, 0) AS BIGINT) AS measurable, CAST(coalesce(i.viewable, 0) AS BIGINT) AS viewable,
       CAST(coalesce(i.reach, 0) AS BIGINT) AS reach, CAST(coalesce(a.conversions, 0) AS BIGINT) AS conversions
FROM keys k
LEFT JOIN i ON k.event_date = i.event_date AND k.advertiser_id = i.advertiser_id AND k.campaign_id IS NOT DISTINCT FROM i.campaign_id
LEFT JOIN c ON k.event_date = c.event_date AND k.advertiser_id = c.advertiser_id AND k.campaign_id IS NOT DISTINCT FROM c.campaign_id
LEFT JOIN a ON k.event_date = a.event_date AND k.advertiser_id = a.advertiser_id AND k.campaign_id IS NOT DISTINCT FROM a.campaign_id
LEFT JOIN campaign_lookup cl ON k.campaign_id = cl.campaign_id
