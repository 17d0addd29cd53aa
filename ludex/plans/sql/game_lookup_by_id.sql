-- with: _game_tables
-- Rows of the game with the smallest id in each normalised table, each row as JSON text.
, pick AS (
    SELECT min(steam_appid) AS id FROM overall_info
)
SELECT 'overall_info' AS table_name, steam_appid, CAST(to_json(t) AS VARCHAR) AS row_json FROM overall_info t WHERE steam_appid = (SELECT id FROM pick)
UNION ALL
SELECT 'pricing_info', steam_appid, CAST(to_json(t) AS VARCHAR) FROM pricing_info t WHERE steam_appid = (SELECT id FROM pick)
UNION ALL
SELECT 'gametype_info', steam_appid, CAST(to_json(t) AS VARCHAR) FROM gametype_info t WHERE steam_appid = (SELECT id FROM pick)
UNION ALL
SELECT 'language_info', steam_appid, CAST(to_json(t) AS VARCHAR) FROM language_info t WHERE steam_appid = (SELECT id FROM pick)
UNION ALL
SELECT 'content_info', steam_appid, CAST(to_json(t) AS VARCHAR) FROM content_info t WHERE steam_appid = (SELECT id FROM pick)
