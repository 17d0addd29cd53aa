-- with: _languages
-- Audio and interface language lists of each stored document's supported-languages markup.
SELECT appid, full_audio_languages, interface_languages FROM parsed
