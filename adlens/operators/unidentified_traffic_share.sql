-- Share of each campaign's impressions served to the unidentified cookie or to no cookie.
SELECT campaign_id, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE user_id = '0') AS BIGINT) AS anonymous,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing,
       (count(*) FILTER (WHERE user_id = '0') + count(*) FILTER (WHERE user_id IS NULL)) / count(*) AS anonymous_share
FROM ad_impressions GROUP BY ALL
