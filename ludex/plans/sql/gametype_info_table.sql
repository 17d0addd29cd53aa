-- with: _game_tables
-- One row per game and category with the game's last genre and its recommendation total.
SELECT * FROM gametype_info
