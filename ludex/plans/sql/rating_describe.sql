-- with: _collection_run
-- Count, mean, sample deviation, extremes and interpolated quartiles of the positive percentage.
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT positive_ratio * 100 AS x FROM overall WHERE negative > 0 AND positive_ratio IS NOT NULL)
