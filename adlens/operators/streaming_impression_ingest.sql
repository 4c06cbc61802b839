-- Every impression row exactly once, repeats included.
SELECT * FROM ad_impressions
