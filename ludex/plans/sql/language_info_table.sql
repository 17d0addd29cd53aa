-- with: _languages
-- One row per game and interface-language entry, with its position.
SELECT steam_appid, pos, interface_languages FROM language_info
