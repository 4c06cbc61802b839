-- Event rows whose campaign, placement, keyword or activity id has no row in its lookup.
SELECT 'ad_impressions' AS log, 'campaign_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT campaign_id) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_values
FROM ad_impressions WHERE campaign_id IS NOT NULL AND campaign_id <> '0'
UNION ALL
SELECT 'ad_impressions' AS log, 'placement_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT placement_id) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_values
FROM ad_impressions WHERE placement_id IS NOT NULL AND placement_id <> '0'
UNION ALL
SELECT 'ad_clicks' AS log, 'campaign_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT campaign_id) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_values
FROM ad_clicks WHERE campaign_id IS NOT NULL AND campaign_id <> '0'
UNION ALL
SELECT 'ad_clicks' AS log, 'placement_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT placement_id) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_values
FROM ad_clicks WHERE placement_id IS NOT NULL AND placement_id <> '0'
UNION ALL
SELECT 'ad_clicks' AS log, 'keyword_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE keyword_id NOT IN (SELECT keyword_id FROM keyword_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT keyword_id) FILTER (WHERE keyword_id NOT IN (SELECT keyword_id FROM keyword_lookup)) AS BIGINT) AS orphan_values
FROM ad_clicks WHERE keyword_id IS NOT NULL AND keyword_id <> '0'
UNION ALL
SELECT 'site_activities' AS log, 'campaign_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT campaign_id) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_lookup)) AS BIGINT) AS orphan_values
FROM site_activities WHERE campaign_id IS NOT NULL AND campaign_id <> '0'
UNION ALL
SELECT 'site_activities' AS log, 'placement_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT placement_id) FILTER (WHERE placement_id NOT IN (SELECT placement_id FROM placement_lookup)) AS BIGINT) AS orphan_values
FROM site_activities WHERE placement_id IS NOT NULL AND placement_id <> '0'
UNION ALL
SELECT 'site_activities' AS log, 'activity_id' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE activity_id NOT IN (SELECT activity_id FROM activity_lookup)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT activity_id) FILTER (WHERE activity_id NOT IN (SELECT activity_id FROM activity_lookup)) AS BIGINT) AS orphan_values
FROM site_activities WHERE activity_id IS NOT NULL AND activity_id <> '0'
