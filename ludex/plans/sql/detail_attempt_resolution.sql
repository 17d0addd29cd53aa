-- The deciding response per requested application: first by (landed_at, response_id)
-- among attempts 1-3 that are not a 429, or a 429 at attempt 3.
SELECT appid, response_id, attempt, http_status, landed_at, body
FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY landed_at, response_id) AS rn
    FROM detail_responses
    WHERE attempt BETWEEN 1 AND 3
      AND (http_status IS NULL OR http_status <> 429 OR attempt = 3)
)
WHERE rn = 1
