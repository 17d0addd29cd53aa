-- with: _marked_languages
-- Every language a game lists, voice-over included, with aliases repaired and valid names marked.
, listed_languages AS (
    SELECT appid, unnest(interface_languages) AS language, full_audio_languages FROM marked_languages
), supporting AS (
    SELECT doc_appid AS steam_appid, appid
    FROM stored WHERE doc_appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_appid ORDER BY landed_at, appid) = 1
)
SELECT s.steam_appid, coalesce(a.language, l.language) AS supported_language,
       bool_or(list_contains(l.full_audio_languages, l.language)) AS full_audio,
       coalesce(a.language, l.language) IN (SELECT language FROM language_names) AS known
FROM supporting s JOIN listed_languages l ON l.appid = s.appid
LEFT JOIN language_aliases a ON a.alias = l.language
GROUP BY ALL
