-- with: _collection_run
-- The 25 best ratios among games with more than 3,000 positive reviews.
SELECT CAST(row_number() OVER (ORDER BY positive_ratio DESC NULLS LAST, steam_appid) AS INTEGER) AS rank,
       steam_appid, name, positive, negative, positive_ratio
FROM overall WHERE positive > 3000 ORDER BY positive_ratio DESC NULLS LAST, steam_appid LIMIT 25
