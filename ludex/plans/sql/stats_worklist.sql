-- with: _collection_run
-- Games to fetch statistics for: one row per stored document.
SELECT steam_appid, name FROM worklist
