-- with: _collection_run
-- Worklist rows whose id has no statistics row; repeats stay.
SELECT w.steam_appid, w.name
FROM worklist w ANTI JOIN stats s ON w.steam_appid = s.steam_appid
