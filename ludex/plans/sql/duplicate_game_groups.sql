-- with: _collection_run
-- Each repeated game id with its arrival numbers (0-based, by landing time then requested id) ascending.
, arrivals AS (
    SELECT doc_appid, row_number() OVER (ORDER BY landed_at, appid) - 1 AS ingest_seq
    FROM stored
)
SELECT doc_appid AS steam_appid, count(*) AS count, list(ingest_seq ORDER BY ingest_seq) AS docs, count(*) - 1 AS n_deleted
FROM arrivals
WHERE doc_appid IS NOT NULL
GROUP BY doc_appid
HAVING count(*) > 1
