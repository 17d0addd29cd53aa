-- with: _collection_run
-- Distinct non-null tags.
SELECT count(DISTINCT tag) AS distinct_tags FROM (SELECT unnest(map_keys(tags)) AS tag FROM stats WHERE cardinality(tags) > 0)
