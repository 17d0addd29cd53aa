-- with: _overall_info
-- Shared CTEs: supported-languages markup parsed per stored document, the per-game interface-language
-- table, its entries split into trimmed lines, and known aliases repaired.
-- White space is Unicode white space plus the separator controls 0x1C-0x1F.
, markup AS (
    SELECT appid, doc_appid, landed_at, data, json_extract_string(data, '$.supported_languages') AS m
    FROM stored
), audio AS (
    SELECT *,
           CASE WHEN m IS NULL OR m = '' THEN []::VARCHAR[]
                ELSE list_sort(list_distinct(regexp_extract_all(m, '<strong>([^\n]*?)</strong>', 1))) END AS full_audio_languages
    FROM markup
), parsed AS (
    SELECT *,
           CASE WHEN m IS NULL OR m = '' THEN []::VARCHAR[]
                ELSE list_sort(list_filter(
                    list_transform(string_split(regexp_replace(m, '<[^>\n]*>', '', 'g'), ','),
                                   lambda p: regexp_replace(p, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')),
                    lambda p: NOT list_contains(full_audio_languages, p))) END AS interface_languages
    FROM audio
), game_languages AS (
    SELECT doc_appid AS steam_appid, interface_languages
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_appid ORDER BY landed_at, appid) AS rn
        FROM parsed WHERE doc_appid IS NOT NULL
    )
    WHERE rn = 1 AND json_type(data, '$.type') = 'VARCHAR' AND json_extract_string(data, '$.type') = 'game'
), language_info AS (
    SELECT steam_appid, CAST(t.i AS INTEGER) AS pos, interface_languages[t.i + 1] AS interface_languages
    FROM game_languages, unnest(range(CAST(len(interface_languages) AS BIGINT))) AS t(i)
), language_lines AS (
    SELECT steam_appid, pos,
           CASE WHEN interface_languages IS NULL THEN [NULL]::VARCHAR[] ELSE string_split(interface_languages, chr(10)) END AS lines
    FROM language_info
), languages_split AS (
    SELECT steam_appid, pos, CAST(t.j AS INTEGER) AS piece,
           regexp_replace(lines[t.j + 1], '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS supported_language
    FROM language_lines, unnest(range(CAST(len(lines) AS BIGINT))) AS t(j)
), languages AS (
    SELECT s.steam_appid, s.pos, s.piece, coalesce(a.language, s.supported_language) AS supported_language
    FROM languages_split s LEFT JOIN language_aliases a ON s.supported_language = a.alias
), released AS (
    SELECT l.steam_appid, l.pos, l.piece, CAST(year(o.release_date) AS INTEGER) AS release_year, l.supported_language
    FROM languages l JOIN overall o ON l.steam_appid = o.steam_appid
    WHERE o.coming_soon = false AND o.release_date >= DATE '2010-01-01' AND o.release_date < DATE '2025-01-01'
), year_counts AS (
    SELECT release_year, supported_language, count(*) AS game_count
    FROM released WHERE supported_language IS NOT NULL
    GROUP BY release_year, supported_language
), uncommon_counts AS (
    -- the six most common interface languages are left out of the uncommon trend
    SELECT * FROM year_counts
    WHERE supported_language NOT IN ('English', 'French', 'Italian', 'German', 'Spanish - Spain', 'Spanish - Latin America')
), top_uncommon AS (
    SELECT row_number() OVER (ORDER BY years DESC, first_year, supported_language) AS rank, *
    FROM (
        SELECT supported_language, count(*) AS years, CAST(min(release_year) AS INTEGER) AS first_year, sum(game_count) AS total
        FROM uncommon_counts GROUP BY supported_language
    )
    ORDER BY years DESC, first_year, supported_language
    LIMIT 15
), uncommon_trend AS (
    SELECT c.release_year, c.supported_language, c.game_count
    FROM uncommon_counts c WHERE c.supported_language IN (SELECT supported_language FROM top_uncommon)
)
