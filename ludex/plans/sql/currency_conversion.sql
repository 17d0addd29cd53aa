-- with: _collection_run
-- Positive prices in currencies with a rate rewritten as US cents (exact, halves away from zero).
SELECT steam_appid, currency, price_final FROM converted
