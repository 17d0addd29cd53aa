-- with: _collection_run
-- Stored games, ledger rows, listed ids and percent complete.
, counts AS (
    SELECT (SELECT count(*) FROM stored) AS stored_games,
           (SELECT count(*) FROM prior_ledger) + (SELECT count(*) FROM new_ledger) AS ledger_rows,
           (SELECT count(*) FROM listed) AS listed
)
SELECT CAST(stored_games AS BIGINT) AS stored_games, CAST(ledger_rows AS BIGINT) AS ledger_rows, CAST(listed AS BIGINT) AS listed,
       CASE WHEN listed > 0 THEN round(100.0 * ledger_rows / listed, 2) END AS percent_complete
FROM counts
