-- with: _collection_run
-- One row per game and tag; games with empty or no tags give one null row.
, exploded AS (
    SELECT steam_appid, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS votes
    FROM stats WHERE cardinality(tags) > 0
)
SELECT steam_appid, tag, votes FROM exploded
UNION ALL
SELECT steam_appid, NULL, NULL FROM stats WHERE tags IS NULL OR cardinality(tags) = 0
