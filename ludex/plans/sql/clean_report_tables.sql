-- with: _languages
-- Row counts of the three cleaned report tables (a game without tags has one tag row of nulls).
SELECT 'overall' AS table_name, (SELECT count(*) FROM overall) AS row_count
UNION ALL SELECT 'tags', (SELECT coalesce(sum(CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN 1 ELSE cardinality(tags) END), 0) FROM stats)
UNION ALL SELECT 'languages', (SELECT count(*) FROM languages)
