-- with: _collection_run
-- Worklist games without statistics, named by their first worklist row (nulls last).
SELECT steam_appid, min(name) AS name
FROM worklist
WHERE steam_appid IS NOT NULL AND steam_appid NOT IN (SELECT steam_appid FROM stats)
GROUP BY steam_appid
