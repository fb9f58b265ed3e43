-- Client five-minute windows with at least 10 requests answered 401 or 429.
WITH per_window AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws, ip,
           count(*) FILTER (WHERE status_code IN (401, 429)) AS failed_requests,
           count(*) AS requests
    FROM access_logs
    GROUP BY ws, ip
)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, ip, failed_requests, requests
FROM per_window
WHERE failed_requests >= 10
