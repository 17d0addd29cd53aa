-- with: _collection_run
-- The wide per-game table: details, converted price, statistics, owner estimate, ratio and revenue.
SELECT * FROM overall
