-- with: _marked_languages
-- Audio and interface languages per stored document, read from the markers.
SELECT appid, full_audio_languages, interface_languages FROM marked_languages
