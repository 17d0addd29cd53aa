-- with: _overall_info
-- Pairs of neighbouring title words scored by their log-likelihood ratio; 'playtest' and 'game' part their neighbours.
, named AS (
    SELECT steam_appid, regexp_extract_all(name, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_'']+') AS raw FROM overall_info
), tokens AS (
    SELECT steam_appid, list_transform(list_filter(
               list_transform(raw, lambda t: CASE WHEN suffix(lower(t), '''s') THEN substring(t, 1, length(t) - 2) ELSE t END),
               lambda t: NOT regexp_matches(t, '^\p{Nd}+$')), lambda t: lower(t)) AS ts
    FROM named
), placed AS (
    SELECT steam_appid, i, ts[i] AS word FROM tokens, unnest(range(1, len(ts) + 1)) AS t(i)
), kept AS (
    SELECT * FROM placed WHERE word NOT IN ('playtest', 'game')
), merged AS (
    -- a plural counts as its singular when the singular occurs
    SELECT steam_appid, i,
           CASE WHEN suffix(word, 's') AND NOT suffix(word, 'ss') AND substring(word, 1, length(word) - 1) IN (SELECT word FROM kept)
                THEN substring(word, 1, length(word) - 1) ELSE word END AS word
    FROM kept
), words AS (
    SELECT word, CAST(count(*) AS DOUBLE) AS k, (SELECT CAST(count(*) AS DOUBLE) FROM merged) AS n FROM merged GROUP BY word
), pairs AS (
    SELECT x.word AS first, y.word AS second, CAST(count(*) AS DOUBLE) AS c
    FROM merged x JOIN merged y ON x.steam_appid = y.steam_appid AND y.i = x.i + 1
    GROUP BY x.word, y.word
), rates AS (
    SELECT first, second, c, a.k AS a, b.k AS b, a.n AS n,
           greatest(b.k / a.n, 1e-10) AS p, greatest(1 - b.k / a.n, 1e-10) AS np,
           greatest(c / a.k, 1e-10) AS q, greatest(1 - c / a.k, 1e-10) AS nq,
           greatest((b.k - c) / (a.n - a.k), 1e-10) AS r, greatest(1 - (b.k - c) / (a.n - a.k), 1e-10) AS nr
    FROM pairs JOIN words a ON a.word = first JOIN words b ON b.word = second
    WHERE a.k < a.n AND b.k < b.n
), scored AS (
    SELECT first || ' ' || second AS phrase, CAST(c AS BIGINT) AS count,
           2 * (c * ln(q) + (a - c) * ln(nq) + (b - c) * ln(r) + (n - a - b + c) * ln(nr)
                - c * ln(p) - (a - c) * ln(np) - (b - c) * ln(p) - (n - a - b + c) * ln(np)) AS score
    FROM rates
)
SELECT phrase, count, score FROM scored WHERE score > 30
