-- with: _collection_run
-- Mean and median positive percentage, rounded to two decimals.
SELECT round(avg(positive_ratio * 100), 2) AS mean_pct, round(median(positive_ratio * 100), 2) AS median_pct
FROM overall WHERE negative > 0 AND positive_ratio IS NOT NULL
