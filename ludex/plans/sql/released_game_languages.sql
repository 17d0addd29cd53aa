-- with: _languages
-- Language rows of games released from 2010 to 2024 and not marked coming soon.
SELECT steam_appid, pos, piece, release_year, supported_language FROM released
