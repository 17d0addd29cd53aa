-- Shared CTEs: one collection run over the landed tables, from listed ids to statistics rows.
WITH pages AS (
    SELECT envelope_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.applist.apps') END AS apps
    FROM app_envelopes
), entries AS (
    SELECT envelope_id, fetched_at, i AS pos, json_extract(apps, '$[' || i || ']') AS entry
    FROM pages, unnest(range(coalesce(CAST(json_array_length(apps) AS BIGINT), 0))) AS t(i)
    WHERE json_type(apps) = 'ARRAY'
), valid_entries AS (
    SELECT envelope_id, fetched_at, pos,
           CASE WHEN json_type(entry, '$.appid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.appid') AS BIGINT) END AS appid,
           json_extract_string(entry, '$.name') AS name
    FROM entries
), listed AS (
    SELECT appid, name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at, envelope_id, pos) AS rn
        FROM valid_entries
        WHERE appid IS NOT NULL AND name IS NOT NULL AND name <> ''
    )
    WHERE rn = 1
), pending AS (
    SELECT appid FROM listed WHERE appid NOT IN (SELECT appid FROM prior_ledger)
), resolved AS (
    SELECT appid, http_status, body, landed_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY landed_at, response_id) AS rn
        FROM detail_responses
        WHERE attempt BETWEEN 1 AND 3
          AND (http_status IS NULL OR http_status <> 429 OR attempt = 3)
    )
    WHERE rn = 1
), shaped AS (
    SELECT appid, http_status, landed_at,
           coalesce(json_valid(body), false) AS ok,
           CASE WHEN json_valid(body) THEN body END AS jbody,
           '$."' || CAST(appid AS VARCHAR) || '"' AS key_path
    FROM resolved
), entry AS (
    SELECT appid, http_status, landed_at, ok,
           coalesce(json_type(jbody) = 'OBJECT' AND json_exists(jbody, key_path), false) AS has_key,
           CASE WHEN json_type(jbody) = 'OBJECT' THEN json_extract(jbody, key_path) END AS e
    FROM shaped
), classified AS (
    SELECT appid, landed_at,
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
        json_extract_string(e, '$.data.name') AS doc_name,
        CASE WHEN json_type(e, '$.data.steam_appid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.data.steam_appid') AS BIGINT) END AS doc_appid,
        json_extract(e, '$.data') AS data
    FROM entry
), new_ledger AS (
    SELECT c.appid, CASE WHEN c.status = 'Success' THEN coalesce(c.doc_name, '') ELSE '' END AS name, c.status
    FROM classified c JOIN pending p ON c.appid = p.appid
), stored AS (
    SELECT c.appid, c.doc_appid, c.landed_at, c.doc_name, c.data
    FROM classified c JOIN pending p ON c.appid = p.appid
    WHERE c.status = 'Success'
), games AS (
    SELECT doc_appid AS steam_appid, data
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_appid ORDER BY landed_at, appid) AS rn
        FROM stored WHERE doc_appid IS NOT NULL
    )
    WHERE rn = 1 AND json_type(data, '$.type') = 'VARCHAR' AND json_extract_string(data, '$.type') = 'game'
), worklist AS (
    SELECT doc_appid AS steam_appid, doc_name AS name FROM stored
), qualifying AS (
    SELECT steam_appid, fetched_at, response_id, CASE WHEN json_valid(body) THEN body END AS jb
    FROM stats_responses
    WHERE http_status = 200
), first_stats AS (
    SELECT steam_appid, jb
    FROM (
        SELECT *, row_number() OVER (PARTITION BY steam_appid ORDER BY fetched_at, response_id) AS rn
        FROM qualifying
        WHERE json_type(jb) = 'OBJECT' AND json_array_length(json_keys(jb)) > 0
    )
    WHERE rn = 1 AND steam_appid IN (SELECT steam_appid FROM worklist WHERE steam_appid IS NOT NULL)
), stats AS (
    SELECT steam_appid,
        CASE WHEN json_type(jb, '$.positive') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jb, '$.positive') AS BIGINT)
             WHEN json_type(jb, '$.positive') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.positive'), '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(trim(json_extract_string(jb, '$.positive')) AS BIGINT) END AS positive,
        CASE WHEN json_type(jb, '$.negative') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jb, '$.negative') AS BIGINT)
             WHEN json_type(jb, '$.negative') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.negative'), '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(trim(json_extract_string(jb, '$.negative')) AS BIGINT) END AS negative,
        CASE WHEN json_type(jb, '$.owners') = 'VARCHAR' THEN json_extract_string(jb, '$.owners') END AS owners,
        CASE WHEN json_type(jb, '$.median_forever') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jb, '$.median_forever') AS BIGINT)
             WHEN json_type(jb, '$.median_forever') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.median_forever'), '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(trim(json_extract_string(jb, '$.median_forever')) AS BIGINT) END AS median_forever,
        CASE WHEN json_type(jb, '$.median_2weeks') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jb, '$.median_2weeks') AS BIGINT)
             WHEN json_type(jb, '$.median_2weeks') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.median_2weeks'), '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(trim(json_extract_string(jb, '$.median_2weeks')) AS BIGINT) END AS median_2weeks,
        CASE WHEN json_type(jb, '$.ccu') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jb, '$.ccu') AS BIGINT)
             WHEN json_type(jb, '$.ccu') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.ccu'), '^\s*[+-]?[0-9]+\s*$')
             THEN TRY_CAST(trim(json_extract_string(jb, '$.ccu')) AS BIGINT) END AS ccu,
        CASE WHEN json_type(jb, '$.tags') = 'OBJECT'
                 THEN map_from_entries(list_transform(json_keys(jb, '$.tags'),
                      lambda k: {'key': k, 'value': TRY_CAST(json_extract_string(json_extract(jb, '$.tags'), '$."' || k || '"') AS BIGINT)}))
             WHEN json_type(jb, '$.tags') = 'ARRAY' AND json_array_length(jb, '$.tags') = 0 THEN MAP {}::MAP(VARCHAR, BIGINT)
        END AS tags
    FROM first_stats
), pricing AS (
    SELECT steam_appid,
           coalesce(CASE WHEN json_type(data, '$.is_free') = 'BOOLEAN' THEN json_extract_string(data, '$.is_free') = 'true' END, false) AS is_free,
           coalesce(CASE WHEN json_type(data, '$.price_overview') = 'OBJECT' THEN json_extract_string(data, '$.price_overview.currency') END, 'N/A') AS currency,
           CASE WHEN json_type(data, '$.price_overview.final') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.final') AS BIGINT) END AS final_price
    FROM games
), converted AS (
    SELECT p.steam_appid, p.is_free,
           CASE WHEN r.rate IS NOT NULL AND p.final_price > 0 THEN 'USD' ELSE p.currency END AS currency,
           CASE WHEN r.rate IS NOT NULL AND p.final_price > 0
                THEN CAST(round(CAST(p.final_price AS DECIMAL(19, 0)) * r.rate, 0) AS BIGINT) ELSE p.final_price END AS price_final
    FROM pricing p LEFT JOIN currency_rates r ON p.currency = r.currency
)
, owners AS (
    SELECT steam_appid, positive, negative,
           CASE WHEN positive + negative <> 0 THEN CAST(positive AS DOUBLE) / (positive + negative) END AS positive_ratio,
           regexp_replace(owners, '[,\s]', '', 'g') AS t
    FROM stats
), owner_parts AS (
    SELECT *,
        CASE WHEN regexp_matches(t, '^[+-]?[0-9]+\.\.[+-]?[0-9]+$') THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)\.\.', 1) AS BIGINT)
             WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS lo,
        CASE WHEN regexp_matches(t, '^[+-]?[0-9]+\.\.[+-]?[0-9]+$') THEN TRY_CAST(regexp_extract(t, '\.\.([+-]?[0-9]+)$', 1) AS BIGINT)
             WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS hi
    FROM owners
), info AS (
    SELECT steam_appid,
           coalesce(json_extract_string(data, '$.name'), 'N/A') AS name,
           regexp_extract(regexp_replace(json_extract_string(data, '$.release_date.date'), '[\s\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
                          '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$', ['mon', 'day', 'yr']) AS d,
           coalesce(CASE WHEN json_type(data, '$.release_date.coming_soon') = 'BOOLEAN' THEN json_extract_string(data, '$.release_date.coming_soon') = 'true' END, false) AS coming_soon
    FROM games
), wide AS (
    SELECT i.steam_appid, i.name,
           CASE WHEN list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(i.d.mon)) > 0
                THEN CAST(try_strptime(i.d.yr || '-' || CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(i.d.mon)) AS VARCHAR) || '-' || i.d.day, '%Y-%m-%d') AS DATE)
           END AS release_date,
           i.coming_soon, c.is_free, c.currency, c.price_final,
           CASE WHEN o.lo IS NOT NULL AND o.hi IS NOT NULL THEN CAST(floor((o.lo + o.hi) / 2) AS BIGINT) END AS owners,
           o.positive, o.negative, o.positive_ratio,
           c.price_final / 100.0 AS price_usd
    FROM info i JOIN converted c ON i.steam_appid = c.steam_appid
    LEFT JOIN owner_parts o ON i.steam_appid = o.steam_appid
)
, overall AS (SELECT steam_appid, name, release_date, coming_soon, is_free, currency, price_final, owners, positive, negative,
       positive_ratio, CAST(price_usd AS DOUBLE) AS price_usd, CAST(price_usd AS DOUBLE) * owners AS revenue
FROM wide
)
