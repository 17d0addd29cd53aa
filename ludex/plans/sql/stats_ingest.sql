-- with: _collection_run
-- One statistics row per worklist game: the first qualifying response's seven fields.
SELECT steam_appid, positive, negative, owners, median_forever, median_2weeks, ccu, tags FROM stats
