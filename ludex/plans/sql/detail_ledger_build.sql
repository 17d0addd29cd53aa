-- Ledger rows of one collection run: listed ids not in the earlier ledger, with the
-- status of their deciding response and, for successes, the game name.
WITH pages AS (
    SELECT envelope_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.applist.apps') END AS apps
    FROM app_envelopes
), entries AS (
    SELECT envelope_id, fetched_at, i AS pos, json_extract(apps, '$[' || i || ']') AS entry
    FROM pages, unnest(range(coalesce(CAST(json_array_length(apps) AS BIGINT), 0))) AS t(i)
    WHERE json_type(apps) = 'ARRAY'
), listed AS (
    SELECT DISTINCT CASE WHEN json_type(entry, '$.appid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.appid') AS BIGINT) END AS appid
    FROM entries
    WHERE json_extract_string(entry, '$.name') IS NOT NULL AND json_extract_string(entry, '$.name') <> ''
), pending AS (
    SELECT appid FROM listed
    WHERE appid IS NOT NULL AND appid NOT IN (SELECT appid FROM prior_ledger)
), resolved AS (
    SELECT appid, http_status, body
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY landed_at, response_id) AS rn
        FROM detail_responses
        WHERE attempt BETWEEN 1 AND 3
          AND (http_status IS NULL OR http_status <> 429 OR attempt = 3)
    )
    WHERE rn = 1
), shaped AS (
    SELECT appid, http_status,
           coalesce(json_valid(body), false) AS ok,
           CASE WHEN json_valid(body) THEN body END AS jbody,
           '$."' || CAST(appid AS VARCHAR) || '"' AS key_path
    FROM resolved
), entry AS (
    SELECT appid, http_status, ok,
           coalesce(json_type(jbody) = 'OBJECT' AND json_exists(jbody, key_path), false) AS has_key,
           CASE WHEN json_type(jbody) = 'OBJECT' THEN json_extract(jbody, key_path) END AS e
    FROM shaped
), classified AS (
    SELECT appid,
        CASE
            WHEN http_status IS NULL THEN 'Network error'
            WHEN http_status = 429 THEN 'Too Many Requests - Skipped'
            WHEN http_status <> 200 THEN 'HTTP ' || CAST(http_status AS VARCHAR)
            WHEN NOT ok THEN 'Network error'
            WHEN NOT has_key THEN 'No valid data'
            WHEN NOT (json_type(e) = 'OBJECT' AND json_type(e, '$.success') = 'BOOLEAN' AND json_extract_string(e, '$.success') = 'true') THEN 'Invalid App ID'
            WHEN json_type(e, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'No valid data'
            WHEN json_extract_string(e, '$.data.type') IS DISTINCT FROM 'game'
                THEN 'Not a game (Type: ' || coalesce(json_extract_string(e, '$.data.type'), 'None') || ' )'
            ELSE 'Success'
        END AS status,
        json_extract_string(e, '$.data.name') AS doc_name
    FROM entry
)
SELECT c.appid,
       CASE WHEN c.status = 'Success' THEN coalesce(c.doc_name, '') ELSE '' END AS name,
       c.status
FROM classified c JOIN pending p ON c.appid = p.appid
