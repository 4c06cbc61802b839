-- Viewability of impressions per partner and tactic of fully formed placement names.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup
            WHERE len(string_split(placement, '_')) >= 8)
SELECT string_split(pl.placement, '_')[8] AS partner, string_split(pl.placement, '_')[3] AS tactic,
       CAST(count(*) AS BIGINT) AS impressions,
       CAST(coalesce(sum(i.measurable_imps), 0) AS BIGINT) AS measurable,
       CAST(coalesce(sum(i.viewable_imps), 0) AS BIGINT) AS viewable,
       coalesce(sum(i.viewable_imps), 0) / nullif(coalesce(sum(i.measurable_imps), 0), 0) AS view_rate
FROM ad_impressions i JOIN pl ON i.placement_id = pl.placement_id
GROUP BY ALL
