-- with: _collection_run
-- The statistics ledger after one run: each game given a statistics row, named by its smallest worklist name.
, names AS (
    SELECT steam_appid, min(name) AS name FROM worklist WHERE steam_appid IS NOT NULL GROUP BY steam_appid
)
SELECT s.steam_appid, n.name
FROM stats s JOIN names n ON s.steam_appid = n.steam_appid
