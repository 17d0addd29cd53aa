-- with: _languages
-- Each chosen language's count in the latest year of the trend (0 when absent); no rows for an empty trend.
, last_year AS (
    SELECT max(release_year) AS y FROM uncommon_trend
)
SELECT CAST((SELECT y FROM last_year) AS INTEGER) AS release_year, t.supported_language, coalesce(u.game_count, 0) AS game_count
FROM top_uncommon t
LEFT JOIN uncommon_trend u ON u.supported_language = t.supported_language AND u.release_year = (SELECT y FROM last_year)
WHERE (SELECT y FROM last_year) IS NOT NULL
