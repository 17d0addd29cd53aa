-- with: _languages
-- Split language rows whose name is not a valid language name (nulls are not reported).
SELECT steam_appid, pos, piece, supported_language FROM languages_split
WHERE supported_language IS NOT NULL AND supported_language NOT IN (SELECT language FROM language_names)
