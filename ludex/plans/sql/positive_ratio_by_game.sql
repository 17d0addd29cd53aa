-- with: _collection_run
-- Share of positive reviews per game; null without counts or reviews.
SELECT steam_appid, positive, negative,
       CASE WHEN positive + negative <> 0 THEN CAST(positive AS DOUBLE) / (positive + negative) END AS positive_ratio
FROM stats
