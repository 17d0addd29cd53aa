-- with: _collection_run
-- Outcome status of each resolved detail request, with the returned document for games and non-games.
SELECT appid, status,
       CASE WHEN status = 'Success' OR status LIKE 'Not a game%' THEN doc_appid END AS doc_appid,
       CASE WHEN status = 'Success' OR status LIKE 'Not a game%' THEN CAST(data AS VARCHAR) END AS game_json
FROM classified
