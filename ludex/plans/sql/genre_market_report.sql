-- with: _collection_run
-- Released games by genre and release year, by genre, by year and in all.
, released AS (
    SELECT o.*, CAST(year(o.release_date) AS INTEGER) AS release_year,
           CASE WHEN json_type(g.data, '$.genres') = 'ARRAY'
                THEN list_distinct(list_filter(list_transform(CAST(json_extract(g.data, '$.genres') AS JSON[]), lambda x: json_extract_string(x, '$.description')), lambda d: d <> ''))
                ELSE [] END AS genres
    FROM overall o JOIN games g ON o.steam_appid = g.steam_appid
    WHERE NOT o.coming_soon
), genre_entries AS (
    SELECT 'genre' AS level, unnest(genres) AS genre, * EXCLUDE (genres) FROM released
    UNION ALL SELECT 'all', NULL, * EXCLUDE (genres) FROM released
), leveled AS (
    SELECT * FROM genre_entries
    UNION ALL SELECT * REPLACE (CASE level WHEN 'genre' THEN 'genre_year' ELSE 'year' END AS level) FROM genre_entries
)
SELECT level, genre, CASE WHEN level IN ('genre_year', 'year') THEN release_year END AS release_year,
       count(*) AS games, count(*) FILTER (is_free) AS free_games,
       median(price_usd) FILTER (NOT is_free) AS median_price_usd,
       avg(positive_ratio * 100) FILTER (negative > 0) AS mean_positive_pct,
       sum(revenue) AS revenue_usd
FROM leveled
GROUP BY ALL
