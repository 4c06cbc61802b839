-- Every placement name parsed into audience, tactic, size, product and partner.
WITH pl AS (SELECT DISTINCT placement_id, placement FROM placement_lookup)
SELECT placement_id,
       string_split(placement, '_')[2] AS audience, string_split(placement, '_')[3] AS tactic,
       string_split(placement, '_')[4] AS size, string_split(placement, '_')[7] AS product,
       string_split(placement, '_')[8] AS partner,
       CAST(coalesce(len(string_split(placement, '_')), 0) AS BIGINT) AS tokens,
       coalesce(len(string_split(placement, '_')), 0) >= 8 AS parsable
FROM pl
