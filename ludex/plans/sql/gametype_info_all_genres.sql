-- with: _collection_run
-- Every category of a game paired with every genre, with the recommendation total.
, lists AS (
    SELECT steam_appid, data,
           CASE WHEN json_type(data, '$.categories') = 'ARRAY' THEN json_array_length(data, '$.categories') END AS n_cat,
           CASE WHEN json_type(data, '$.genres') = 'ARRAY' THEN json_array_length(data, '$.genres') END AS n_gen,
           CASE WHEN json_type(data, '$.recommendations.total') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(data, '$.recommendations.total') AS BIGINT) END AS total_recommendations
    FROM games
), pairs AS (
    SELECT l.steam_appid, l.total_recommendations,
           CAST(c.i AS INTEGER) AS category_pos, json_extract(l.data, '$.categories[' || c.i || ']') AS cat,
           CAST(g.j AS INTEGER) AS genre_pos, json_extract(l.data, '$.genres[' || g.j || ']') AS genre
    FROM lists l, unnest(range(CAST(l.n_cat AS BIGINT))) AS c(i), unnest(range(CAST(l.n_gen AS BIGINT))) AS g(j)
    WHERE l.n_cat > 0 AND l.n_gen > 0
)
SELECT steam_appid, category_pos,
       CAST(json_extract(cat, '$.id') AS BIGINT) AS category_id,
       json_extract_string(cat, '$.description') AS category_description,
       TRY_CAST(json_extract_string(genre, '$.id') AS BIGINT) AS genre_id,
       json_extract_string(genre, '$.description') AS genre_description,
       total_recommendations, genre_pos
FROM pairs
WHERE json_type(cat, '$.id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(cat, '$.id') AS BIGINT) <> 0
  AND json_extract_string(genre, '$.id') IS NOT NULL AND json_extract_string(genre, '$.id') NOT IN ('', '0')
