-- with: _collection_run
-- Paid-game prices up to $200 in 200 equal-width bins over the observed range.
, v AS (
    SELECT CAST(price_usd AS DOUBLE) AS x FROM overall WHERE is_free = false AND price_usd > 0 AND price_usd <= 200 AND NOT isnan(price_usd)
), span AS (
    SELECT min(x) AS lo0, max(x) AS hi0 FROM v
), p AS (
    SELECT lo, hi, (hi - lo) / 200 AS step, 200 / (hi - lo) AS norm
    FROM (
        SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
        FROM span WHERE lo0 IS NOT NULL
    )
), guess AS (
    SELECT x, (SELECT lo FROM p) AS lo, (SELECT hi FROM p) AS hi, (SELECT step FROM p) AS step,
           least(CAST(floor((x - (SELECT lo FROM p)) * (SELECT norm FROM p)) AS INTEGER), 199) AS b
    FROM v
), down AS (
    SELECT x, lo, hi, step, CASE WHEN x < (CASE WHEN b >= 200 THEN hi ELSE b * step + lo END) THEN b - 1 ELSE b END AS b FROM guess
), placed AS (
    SELECT CASE WHEN x >= (CASE WHEN b + 1 >= 200 THEN hi ELSE (b + 1) * step + lo END) AND b <> 199 THEN b + 1 ELSE b END AS bin
    FROM down
), counts AS (
    SELECT bin, count(*) AS c FROM placed GROUP BY bin
), bins AS (
    SELECT unnest(range(200)) AS i, lo, step FROM p
)
SELECT b.i AS bin, b.i * b.step + b.lo AS lo, b.i * b.step + b.lo + b.step AS hi, coalesce(c.c, 0) AS count
FROM bins b LEFT JOIN counts c ON c.bin = b.i
