-- with: _game_tables
-- Age ratings per game; null where any enclosing level is missing.
SELECT * FROM content_info
