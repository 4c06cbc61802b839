-- Impressions per user and audience segment, impressions without a partner left out.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup),
enriched AS (
  SELECT i.user_id, i.campaign_id, c.campaign,
         string_split(pl.placement, '_')[3] AS tactic,
         string_split(pl.placement, '_')[8] AS partner
  FROM ad_impressions i
  JOIN pl ON i.placement_id = pl.placement_id
  LEFT JOIN campaign_lookup c ON i.campaign_id = c.campaign_id
  WHERE i.advertiser_id = '4410021' AND i.user_id IS NOT NULL AND i.user_id <> '0'
    AND string_split(pl.placement, '_')[2] = 'PRO')
SELECT user_id, campaign_id, campaign, partner, tactic, CAST(count(*) AS BIGINT) AS impressions
FROM enriched
WHERE partner IS NOT NULL AND partner <> 'NULL'
GROUP BY ALL
