-- with: _collection_run
-- Prices of paid games up to $200.
SELECT steam_appid, price_usd FROM overall WHERE is_free = false AND price_usd > 0 AND price_usd <= 200
