-- Valid app-list entries before and after keeping one per appid.
WITH pages AS (
    SELECT CASE WHEN json_valid(body) THEN json_extract(body, '$.applist.apps') END AS apps
    FROM app_envelopes
), entries AS (
    SELECT json_extract(apps, '$[' || i || ']') AS entry
    FROM pages, unnest(range(coalesce(CAST(json_array_length(apps) AS BIGINT), 0))) AS t(i)
    WHERE json_type(apps) = 'ARRAY'
), valid AS (
    SELECT CASE WHEN json_type(entry, '$.appid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.appid') AS BIGINT) END AS appid,
           json_extract_string(entry, '$.name') AS name
    FROM entries
)
SELECT CAST(count(*) AS BIGINT) AS original,
       CAST(count(DISTINCT appid) AS BIGINT) AS "unique",
       CAST(count(*) - count(DISTINCT appid) AS BIGINT) AS removed
FROM valid
WHERE appid IS NOT NULL AND name IS NOT NULL AND name <> ''
