-- with: _collection_run
-- Shared CTE: the general-information row of each game.
, parts AS (
    SELECT steam_appid, data,
           regexp_extract(regexp_replace(json_extract_string(data, '$.release_date.date'), '[\s\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
                          '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$', ['mon', 'day', 'yr']) AS d
    FROM games
), overall_info AS (
    SELECT steam_appid,
           json_extract_string(data, '$.type') AS type,
           coalesce(json_extract_string(data, '$.name'), 'N/A') AS name,
           CASE WHEN json_type(data, '$.release_date') = 'OBJECT'
                     AND list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(d.mon)) > 0
                THEN CAST(try_strptime(d.yr || '-' || CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(d.mon)) AS VARCHAR) || '-' || d.day, '%Y-%m-%d') AS DATE)
           END AS release_date,
           coalesce(CASE WHEN json_type(data, '$.release_date.coming_soon') = 'BOOLEAN' THEN json_extract_string(data, '$.release_date.coming_soon') = 'true' END, false) AS coming_soon,
           coalesce(json_extract_string(data, '$.about_the_game'), 'N/A') AS about_the_game,
           CASE WHEN json_type(data, '$.developers') = 'ARRAY'
                THEN array_to_string(list_transform(CAST(json_extract(data, '$.developers') AS JSON[]), lambda x: json_extract_string(x, '$')), ', ')
                ELSE 'N/A' END AS developers,
           CASE WHEN json_type(data, '$.publishers') = 'ARRAY'
                THEN array_to_string(list_transform(CAST(json_extract(data, '$.publishers') AS JSON[]), lambda x: json_extract_string(x, '$')), ', ')
                ELSE 'N/A' END AS publishers
    FROM parts
)
