-- with: _collection_run
-- Games per tag.
SELECT tag, count(*) AS count
FROM (SELECT unnest(map_keys(tags)) AS tag FROM stats WHERE cardinality(tags) > 0)
GROUP BY tag
