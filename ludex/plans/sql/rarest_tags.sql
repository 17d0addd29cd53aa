-- with: _collection_run
-- The 25 least frequent tags, ties by tag descending.
, freq AS (SELECT tag, count(*) AS count FROM (SELECT unnest(map_keys(tags)) AS tag FROM stats WHERE cardinality(tags) > 0) GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count, tag DESC) AS INTEGER) AS rank, tag, count
FROM freq ORDER BY count, tag DESC LIMIT 25
