-- with: _collection_run
-- The 25 most frequent tags.
, freq AS (SELECT tag, count(*) AS count FROM (SELECT unnest(map_keys(tags)) AS tag FROM stats WHERE cardinality(tags) > 0) GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag COLLATE "binary") AS INTEGER) AS rank, tag, count
FROM freq ORDER BY count DESC, tag COLLATE "binary" LIMIT 25
