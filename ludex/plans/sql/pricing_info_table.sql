-- with: _game_tables
-- Price block per game in hundredths, with defaults for games without one.
SELECT * FROM pricing_info
