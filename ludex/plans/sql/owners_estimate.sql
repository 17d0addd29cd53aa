-- with: _collection_run
-- Owner-count range text as low, high and mid estimate.
, cleaned AS (
    SELECT steam_appid, regexp_replace(owners, '[, ]', '', 'g') AS t FROM stats
), parts AS (
    SELECT steam_appid,
        CASE WHEN regexp_matches(t, '^[+-]?[0-9]+\.\.[+-]?[0-9]+$') THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)\.\.', 1) AS BIGINT)
             WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS lo,
        CASE WHEN regexp_matches(t, '^[+-]?[0-9]+\.\.[+-]?[0-9]+$') THEN TRY_CAST(regexp_extract(t, '\.\.([+-]?[0-9]+)$', 1) AS BIGINT)
             WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS hi
    FROM cleaned
)
SELECT steam_appid,
       CASE WHEN hi IS NOT NULL THEN lo END AS owners_low,
       CASE WHEN lo IS NOT NULL THEN hi END AS owners_high,
       CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN CAST(trunc((lo + hi) / 2) AS BIGINT) END AS owners_estimate
FROM parts
