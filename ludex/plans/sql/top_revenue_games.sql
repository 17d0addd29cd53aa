-- with: _collection_run
-- The 50 games with the highest revenue, in millions of dollars.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, steam_appid) AS INTEGER) AS rank,
       steam_appid, name, owners, price_usd, revenue / 1e6 AS revenue_musd
FROM overall ORDER BY revenue DESC NULLS LAST, steam_appid LIMIT 50
