-- with: _languages
-- Language entries split into one trimmed row per line.
SELECT steam_appid, pos, piece, supported_language FROM languages_split
