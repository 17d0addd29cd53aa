-- with: _game_tables
-- Games covered by the game-type and language tables, and how many flattening lost.
, covered AS (
    SELECT 'gametype_info' AS table_name, count(DISTINCT steam_appid) AS unique_games FROM gametype_info
    UNION ALL
    SELECT 'language_info', count(DISTINCT steam_appid) FROM language_info
)
SELECT table_name, unique_games, (SELECT count(*) FROM games) AS total_games, (SELECT count(*) FROM games) - unique_games AS games_lost
FROM covered
