-- Requests per five minutes of request time, copies counted once.
WITH requests AS (SELECT DISTINCT response_id, requested_at, http_status FROM detail_responses)
SELECT time_bucket(INTERVAL '5 minutes', requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 429)) AS failed,
       count(*) > 200 AS over_limit
FROM requests
GROUP BY window_start
