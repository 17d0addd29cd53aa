-- with: _collection_run
-- Listed ids without a ledger row (earlier ledger plus this run).
SELECT l.appid, l.name
FROM listed l
WHERE l.appid NOT IN (SELECT appid FROM prior_ledger) AND l.appid NOT IN (SELECT appid FROM new_ledger)
