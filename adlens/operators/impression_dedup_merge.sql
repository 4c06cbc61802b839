-- Each distinct impression row once.
SELECT DISTINCT * FROM ad_impressions
