-- with: _collection_run
-- Every developer's and publisher's games, release span, revenue, its share of the market and best-selling game.
, credits AS (
    SELECT steam_appid, 'developer' AS role, unnest(list_distinct(list_transform(CAST(json_extract(data, '$.developers') AS JSON[]), lambda x: json_extract_string(x, '$')))) AS studio
    FROM games WHERE json_type(data, '$.developers') = 'ARRAY'
    UNION ALL
    SELECT steam_appid, 'publisher', unnest(list_distinct(list_transform(CAST(json_extract(data, '$.publishers') AS JSON[]), lambda x: json_extract_string(x, '$'))))
    FROM games WHERE json_type(data, '$.publishers') = 'ARRAY'
)
SELECT role, studio, count(*) AS games, min(release_date) AS first_release, max(release_date) AS last_release,
       sum(revenue) AS revenue_usd,
       sum(revenue) / nullif((SELECT sum(revenue) FROM overall), 0) AS revenue_share,
       first(o.steam_appid ORDER BY revenue DESC NULLS LAST, o.steam_appid) AS top_appid
FROM credits c JOIN overall o ON c.steam_appid = o.steam_appid
WHERE studio <> ''
GROUP BY role, studio
