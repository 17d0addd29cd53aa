-- with: _game_tables
-- Row count of each of the five normalised game tables (general, pricing and age-rating tables have one row per game).
SELECT 'overall_info' AS table_name, (SELECT count(*) FROM games) AS row_count
UNION ALL SELECT 'pricing_info', (SELECT count(*) FROM games)
UNION ALL SELECT 'gametype_info', (SELECT count(*) FROM gametype_info)
UNION ALL SELECT 'language_info', (SELECT count(*) FROM language_info)
UNION ALL SELECT 'content_info', (SELECT count(*) FROM games)
