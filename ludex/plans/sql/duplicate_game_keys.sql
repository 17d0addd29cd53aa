-- with: _collection_run
-- Game ids stored more than once in the loaded collection, with how often.
SELECT doc_appid AS steam_appid, count(*) AS count
FROM stored
WHERE doc_appid IS NOT NULL
GROUP BY doc_appid
HAVING count(*) > 1
