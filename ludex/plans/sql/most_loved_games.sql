-- with: _collection_run
-- The 25 games with the most positive reviews among those with a negative review.
SELECT CAST(row_number() OVER (ORDER BY positive DESC NULLS LAST, steam_appid) AS INTEGER) AS rank,
       steam_appid, name, positive, negative, positive_ratio
FROM overall WHERE negative > 0 ORDER BY positive DESC NULLS LAST, steam_appid LIMIT 25
