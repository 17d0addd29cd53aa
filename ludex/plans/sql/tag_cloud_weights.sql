-- with: _collection_run
-- Tag word-cloud terms: the 200 most frequent, plurals merged, weighted by the most frequent.
, texts AS (
    SELECT tag AS t FROM (SELECT unnest(map_keys(tags)) AS tag FROM stats WHERE cardinality(tags) > 0) WHERE tag IS NOT NULL
), raw AS (
    SELECT unnest(regexp_extract_all(t, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_'']+')) AS tok FROM texts
), unpossessed AS (
    SELECT CASE WHEN suffix(lower(tok), '''s') THEN substring(tok, 1, length(tok) - 2) ELSE tok END AS tok FROM raw
), terms AS (
    SELECT lower(tok) AS term FROM unpossessed WHERE NOT regexp_matches(tok, '^\p{Nd}+$')
), counts AS (
    SELECT term, count(*) AS count FROM terms WHERE true GROUP BY term
), keyed AS (
    SELECT *, CASE WHEN suffix(term, 's') AND NOT suffix(term, 'ss') THEN substring(term, 1, length(term) - 1) ELSE term END AS k
    FROM counts
), merged AS (
    -- a plural counts as its singular when the singular occurs
    SELECT CASE WHEN bool_or(term = k) THEN k ELSE max(term) END AS term, sum(count) AS count
    FROM keyed GROUP BY k
), top AS (
    SELECT term, count FROM merged ORDER BY count DESC, term COLLATE "binary" LIMIT 200
)
SELECT term, count, CAST(count AS DOUBLE) / max(count) OVER () AS weight FROM top
