-- In-audience impressions of identified users, with campaign name, tactic and partner.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup)
SELECT i.user_id, i.campaign_id, c.campaign, i.placement_id, i.ad_id,
       string_split(pl.placement, '_')[3] AS tactic,
       string_split(pl.placement, '_')[8] AS partner,
       i.event_time, i.event_date
FROM ad_impressions i
JOIN pl ON i.placement_id = pl.placement_id
LEFT JOIN campaign_lookup c ON i.campaign_id = c.campaign_id
WHERE i.advertiser_id = '4410021'
  AND i.user_id IS NOT NULL AND i.user_id <> '0'
  AND string_split(pl.placement, '_')[2] = 'PRO'
