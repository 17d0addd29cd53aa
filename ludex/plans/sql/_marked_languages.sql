-- with: _languages
-- Marker-aware language lists: the footnote from the first <br> is dropped; each comma-separated entry,
-- tags and stars removed and trimmed, is an interface language, and an audio language when followed by
-- <strong>*</strong> or wrapped in <strong>. Distinct, sorted, empty names left out.
, marked_body AS (
    SELECT appid, regexp_replace(coalesce(m, ''), '(?s)<br[\t\n\x{0b}\f\r ]*/?>.*$', '') AS b
    FROM markup
), marked_entries AS (
    SELECT appid,
           list_transform(string_split(b, ','), lambda e: {
               'name': regexp_replace(regexp_replace(regexp_replace(e, '<[^>\n]*>', '', 'g'), '\*', '', 'g'),
                                      '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
               'audio': regexp_matches(e, '<strong>\*</strong>') OR regexp_matches(e, '<strong>[^<\n]*[^*<\n][^<\n]*</strong>')
           }) AS es
    FROM marked_body
), marked_languages AS (
    SELECT appid,
           list_sort(list_distinct(list_transform(list_filter(es, lambda e: e.name <> '' AND e.audio), lambda e: e.name))) AS full_audio_languages,
           list_sort(list_distinct(list_transform(list_filter(es, lambda e: e.name <> ''), lambda e: e.name))) AS interface_languages
    FROM marked_entries
)
