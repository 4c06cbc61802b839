-- Lookup keys that occur more than once, with copies and distinct variants.
SELECT 'campaign_lookup' AS lookup, campaign_id AS key, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_lookup d WHERE d.campaign_id = x.campaign_id)) AS BIGINT) AS variants
FROM campaign_lookup x GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'placement_lookup', placement_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM placement_lookup d WHERE d.placement_id = x.placement_id))
FROM placement_lookup x GROUP BY placement_id HAVING count(*) > 1
UNION ALL
SELECT 'keyword_lookup', keyword_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM keyword_lookup d WHERE d.keyword_id = x.keyword_id))
FROM keyword_lookup x GROUP BY keyword_id HAVING count(*) > 1
UNION ALL
SELECT 'activity_lookup', activity_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_lookup d WHERE d.activity_id = x.activity_id))
FROM activity_lookup x GROUP BY activity_id HAVING count(*) > 1
