-- with: _collection_run
-- The 10 highest prices in dollars, with no filter.
SELECT CAST(row_number() OVER (ORDER BY price_usd DESC NULLS LAST, steam_appid) AS INTEGER) AS rank, steam_appid, name, price_usd
FROM overall ORDER BY price_usd DESC NULLS LAST, steam_appid LIMIT 10
