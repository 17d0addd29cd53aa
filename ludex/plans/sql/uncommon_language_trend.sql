-- with: _languages
-- Yearly counts of the fifteen chosen uncommon languages.
SELECT release_year, supported_language, game_count FROM uncommon_trend
