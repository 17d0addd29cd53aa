-- with: _collection_run
-- Mean and median price of non-free games with a known price.
SELECT count(price_usd) AS n, avg(price_usd) AS mean_price, median(price_usd) AS median_price
FROM overall WHERE is_free = false AND price_usd IS NOT NULL
