-- with: _collection_run
-- Share of each year's tagged releases that carries a tag, and its change from the calendar year before.
, tagged AS (
    SELECT s.steam_appid, CAST(year(o.release_date) AS INTEGER) AS release_year, map_keys(s.tags) AS tags
    FROM stats s JOIN overall o ON s.steam_appid = o.steam_appid
    WHERE NOT o.coming_soon AND o.release_date >= DATE '2010-01-01' AND o.release_date < DATE '2025-01-01' AND cardinality(s.tags) > 0
), years AS (
    SELECT release_year, count(*) AS total FROM tagged GROUP BY release_year
), carried AS (
    SELECT release_year, unnest(tags) AS tag FROM tagged
), counts AS (
    SELECT release_year, tag, count(*) AS games FROM carried GROUP BY release_year, tag
), grid AS (
    SELECT y.release_year, t.tag, coalesce(c.games, 0) AS games, coalesce(c.games, 0) / y.total AS share
    FROM years y CROSS JOIN (SELECT DISTINCT tag FROM carried) t
    LEFT JOIN counts c ON c.release_year = y.release_year AND c.tag = t.tag
)
SELECT g.release_year, g.tag, g.games, g.share, g.share - b.share AS share_change
FROM grid g LEFT JOIN grid b ON b.tag = g.tag AND b.release_year = g.release_year - 1
