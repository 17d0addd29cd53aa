-- with: _collection_run
-- The full ledger after one collection run: the earlier ledger followed by this run's rows.
SELECT appid, name, status FROM prior_ledger
UNION ALL
SELECT appid, name, status FROM new_ledger
