-- with: _languages
-- Language rows with known aliases replaced by their English names.
SELECT steam_appid, pos, piece, supported_language FROM languages
