-- with: _collection_run
-- Games with a negative review and a known ratio, in percent.
SELECT steam_appid, name, positive, negative, positive_ratio * 100 AS positive_pct
FROM overall WHERE negative > 0 AND positive_ratio IS NOT NULL
