-- Longest runs of a game's responses with the same price, in order of request.
WITH answered AS (
    SELECT DISTINCT response_id, requested_at, json_extract(body, '$."' || appid || '"') AS entry
    FROM detail_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), documents AS (
    SELECT response_id, requested_at, json_extract(entry, '$.data') AS data
    FROM answered
    WHERE json_type(entry, '$.success') = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
      AND json_type(entry, '$.data') = 'OBJECT' AND json_extract_string(entry, '$.data.type') = 'game'
      AND json_type(entry, '$.data.steam_appid') IN ('BIGINT', 'UBIGINT')
), priced AS (
    SELECT CAST(json_extract(data, '$.steam_appid') AS BIGINT) AS steam_appid, requested_at, response_id,
           {'is_free': coalesce(CASE WHEN json_type(data, '$.is_free') = 'BOOLEAN' THEN json_extract_string(data, '$.is_free') = 'true' END, false),
            'currency': coalesce(json_extract_string(data, '$.price_overview.currency'), 'N/A'),
            'discount_percent': coalesce(CASE WHEN json_type(data, '$.price_overview.discount_percent') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.discount_percent') AS BIGINT) END, 0),
            'initial_price': CASE WHEN json_type(data, '$.price_overview.initial') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.initial') AS BIGINT) END,
            'final_price': CASE WHEN json_type(data, '$.price_overview.final') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.price_overview.final') AS BIGINT) END} AS price
    FROM documents
), marked AS (
    SELECT *, coalesce(CAST(price IS DISTINCT FROM lag(price) OVER w AS INTEGER), 1) AS starts
    FROM priced WINDOW w AS (PARTITION BY steam_appid ORDER BY requested_at, response_id)
), numbered AS (
    SELECT *, CAST(sum(starts) OVER (PARTITION BY steam_appid ORDER BY requested_at, response_id) - 1 AS INTEGER) AS period FROM marked
), periods AS (
    SELECT steam_appid, period, min(requested_at) AS valid_from, any_value(price) AS price, count(*) AS observations
    FROM numbered GROUP BY steam_appid, period
)
SELECT steam_appid, period, valid_from, lead(valid_from) OVER (PARTITION BY steam_appid ORDER BY period) AS valid_to,
       price.is_free, price.currency, price.discount_percent, price.initial_price, price.final_price, observations
FROM periods
