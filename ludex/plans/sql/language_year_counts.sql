-- with: _languages
-- Language rows per release year and language.
SELECT release_year, supported_language, game_count FROM year_counts
