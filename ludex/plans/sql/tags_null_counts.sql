-- with: _collection_run
-- Nulls per column of the tag table.
, tag_rows AS (
    SELECT steam_appid, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS votes FROM stats WHERE cardinality(tags) > 0
    UNION ALL
    SELECT steam_appid, NULL, NULL FROM stats WHERE tags IS NULL OR cardinality(tags) = 0
)
SELECT 'steam_appid' AS column_name, count(*) FILTER (WHERE steam_appid IS NULL) AS nulls FROM tag_rows
UNION ALL SELECT 'tag', count(*) FILTER (WHERE tag IS NULL) FROM tag_rows
UNION ALL SELECT 'votes', count(*) FILTER (WHERE votes IS NULL) FROM tag_rows
