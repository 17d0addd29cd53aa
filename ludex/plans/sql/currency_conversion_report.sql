-- with: _collection_run
-- Conversion outcome counts per original currency over non-null prices.
SELECT p.currency,
       CASE WHEN p.currency = 'USD' THEN 'already_usd'
            WHEN r.rate IS NOT NULL AND p.final_price > 0 THEN 'converted'
            WHEN p.final_price <= 0 THEN 'non_positive'
            ELSE 'no_rate' END AS outcome,
       count(*) AS count
FROM pricing p LEFT JOIN currency_rates r ON p.currency = r.currency
WHERE p.final_price IS NOT NULL
GROUP BY ALL
