-- with: _game_tables
-- Row counts of the five normalised tables the table-building job writes.
SELECT 'overall_info' AS table_name, (SELECT count(*) FROM overall_info) AS row_count
UNION ALL SELECT 'pricing_info', (SELECT count(*) FROM pricing_info)
UNION ALL SELECT 'gametype_info', (SELECT count(*) FROM gametype_info)
UNION ALL SELECT 'language_info', (SELECT count(*) FROM language_info)
UNION ALL SELECT 'content_info', (SELECT count(*) FROM content_info)
