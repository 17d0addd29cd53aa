-- with: _collection_run
-- Listed ids in neither the ledger after this run nor the stored documents.
SELECT l.appid, l.name
FROM listed l
WHERE l.appid NOT IN (SELECT appid FROM prior_ledger)
  AND l.appid NOT IN (SELECT appid FROM new_ledger)
  AND l.appid NOT IN (SELECT doc_appid FROM stored WHERE doc_appid IS NOT NULL)
