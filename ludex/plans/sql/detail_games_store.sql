-- with: _collection_run
-- Documents of this run's successful pending requests (nothing stored before the run).
SELECT appid, doc_appid, landed_at, CAST(data AS VARCHAR) AS game_json FROM stored
