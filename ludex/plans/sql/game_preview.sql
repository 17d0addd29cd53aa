-- with: _overall_info
-- The first ten general-information rows by game id, each as JSON text.
SELECT CAST(row_number() OVER (ORDER BY steam_appid) AS INTEGER) AS rank, steam_appid, CAST(to_json(o) AS VARCHAR) AS row_json
FROM overall_info o
ORDER BY steam_appid
LIMIT 10
