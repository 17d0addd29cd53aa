-- with: _languages
-- Shared CTEs: the game-type rows (each category with the last genre), pricing and age-rating rows,
-- beside the general-information and language tables.
, lists AS (
    SELECT steam_appid, data,
           CASE WHEN json_type(data, '$.categories') = 'ARRAY' THEN json_array_length(data, '$.categories') END AS n_cat,
           CASE WHEN json_type(data, '$.genres') = 'ARRAY' THEN json_array_length(data, '$.genres') END AS n_gen,
           CASE WHEN json_type(data, '$.recommendations.total') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(data, '$.recommendations.total') AS BIGINT) END AS total_recommendations
    FROM games
), cats AS (
    SELECT l.steam_appid, l.total_recommendations, CAST(c.i AS INTEGER) AS category_pos,
           json_extract(l.data, '$.categories[' || c.i || ']') AS cat,
           json_extract(l.data, '$.genres[' || (l.n_gen - 1) || ']') AS genre
    FROM lists l, unnest(range(CAST(l.n_cat AS BIGINT))) AS c(i)
    WHERE l.n_cat > 0 AND l.n_gen > 0
), gametype_info AS (
    SELECT steam_appid, category_pos,
           CASE WHEN json_type(cat, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(cat, '$.id') AS BIGINT) END AS category_id,
           json_extract_string(cat, '$.description') AS category_description,
           TRY_CAST(json_extract_string(genre, '$.id') AS BIGINT) AS genre_id,
           json_extract_string(genre, '$.description') AS genre_description,
           total_recommendations
    FROM cats
    WHERE json_type(cat, '$.id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(cat, '$.id') AS BIGINT) <> 0
      AND json_extract_string(genre, '$.id') IS NOT NULL AND json_extract_string(genre, '$.id') NOT IN ('', '0')
), pricing_info AS (
    SELECT steam_appid,
           coalesce(CASE WHEN json_type(data, '$.is_free') = 'BOOLEAN' THEN json_extract_string(data, '$.is_free') = 'true' END, false) AS is_free,
           coalesce(CASE WHEN json_type(data, '$.price_overview') = 'OBJECT' THEN json_extract_string(data, '$.price_overview.currency') END, 'N/A') AS currency,
           coalesce(CASE WHEN json_type(data, '$.price_overview.discount_percent') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.discount_percent') AS BIGINT) END, 0) AS discount_percent,
           CASE WHEN json_type(data, '$.price_overview.initial') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.initial') AS BIGINT) END AS initial_price,
           CASE WHEN json_type(data, '$.price_overview.final') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.final') AS BIGINT) END AS final_price
    FROM games
), content_info AS (
    SELECT steam_appid,
           CASE WHEN json_type(data, '$.ratings.esrb') = 'OBJECT' THEN json_extract_string(data, '$.ratings.esrb.rating') END AS esrb_rating,
           CASE WHEN json_type(data, '$.ratings.esrb') = 'OBJECT' THEN json_extract_string(data, '$.ratings.esrb.descriptors') END AS esrb_descriptors,
           CASE WHEN json_type(data, '$.ratings.pegi') = 'OBJECT' THEN json_extract_string(data, '$.ratings.pegi.rating') END AS pegi_rating
    FROM games
)
