-- Each campaign classified as paid search or not, with its tier from ordered name rules.
SELECT campaign_id, coalesce(contains(campaign, 'Search'), false) AS is_search,
       CASE WHEN contains(campaign, 'ATL') THEN 'ATL' WHEN contains(campaign, 'BTL') THEN 'BTL' ELSE 'Other' END AS tier
FROM campaign_lookup
