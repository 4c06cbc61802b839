-- Per audience segment and week: reach, impressions, frequency, new users and cumulative reach.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
enriched AS (
  SELECT i.user_id, i.campaign_id, c.campaign, i.event_date,
         string_split(pl.placement, '_')[3] AS tactic,
         string_split(pl.placement, '_')[8] AS partner
  FROM ad_impressions i
  JOIN pl ON i.placement_id = pl.placement_id
  LEFT JOIN campaign_lookup c ON i.campaign_id = c.campaign_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0'
    AND string_split(pl.placement, '_')[2] = 'PRO'),
w AS (
  SELECT user_id, campaign_id, campaign, partner, tactic, CAST(date_trunc('week', event_date) AS DATE) AS week_start
  FROM enriched WHERE partner IS NOT NULL AND partner <> 'NULL'),
firsts AS (SELECT campaign_id, campaign, partner, tactic, user_id, min(week_start) AS first_week FROM w GROUP BY ALL),
weekly AS (
  SELECT campaign_id, campaign, partner, tactic, week_start, count(DISTINCT user_id) AS reach, count(*) AS impressions
  FROM w GROUP BY ALL)
SELECT k.campaign_id, k.campaign, k.partner, k.tactic, k.week_start, CAST(k.reach AS BIGINT) AS reach,
       CAST(k.impressions AS BIGINT) AS impressions, k.impressions / k.reach AS frequency,
       CAST((SELECT count(*) FROM firsts f WHERE f.campaign_id IS NOT DISTINCT FROM k.campaign_id
             AND f.campaign IS NOT DISTINCT FROM k.campaign AND f.partner IS NOT DISTINCT FROM k.partner
             AND f.tactic IS NOT DISTINCT FROM k.tactic AND f.first_week = k.week_start) AS BIGINT) AS new_users,
       CAST((SELECT count(*) FROM firsts f WHERE f.campaign_id IS NOT DISTINCT FROM k.campaign_id
             AND f.campaign IS NOT DISTINCT FROM k.campaign AND f.partner IS NOT DISTINCT FROM k.partner
             AND f.tactic IS NOT DISTINCT FROM k.tactic AND f.first_week <= k.week_start) AS BIGINT) AS cumulative_reach
FROM weekly k
