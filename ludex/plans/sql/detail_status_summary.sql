-- with: _collection_run
-- Ledger rows per status (earlier ledger plus this run) and their percent.
, full_ledger AS (
    SELECT appid, name, status FROM prior_ledger UNION ALL SELECT appid, name, status FROM new_ledger
)
SELECT status, count(*) AS rows, round(count(*) * 100.0 / (SELECT count(*) FROM full_ledger), 2) AS percent
FROM full_ledger GROUP BY status
