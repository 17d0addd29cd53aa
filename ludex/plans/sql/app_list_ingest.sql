-- Valid applications: first valid entry per appid by (fetched_at, envelope_id, position).
WITH pages AS (
    SELECT envelope_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.applist.apps') END AS apps
    FROM app_envelopes
), entries AS (
    SELECT envelope_id, fetched_at, i AS pos, json_extract(apps, '$[' || i || ']') AS entry
    FROM pages, unnest(range(coalesce(CAST(json_array_length(apps) AS BIGINT), 0))) AS t(i)
    WHERE json_type(apps) = 'ARRAY'
), valid AS (
    SELECT envelope_id, fetched_at, pos,
           CASE WHEN json_type(entry, '$.appid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.appid') AS BIGINT) END AS appid,
           json_extract_string(entry, '$.name') AS name
    FROM entries
)
SELECT appid, name
FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at, envelope_id, pos) AS rn
    FROM valid
    WHERE appid IS NOT NULL AND name IS NOT NULL AND name <> ''
)
WHERE rn = 1
