-- Per-client five-minute features of the whole curated log.
WITH features AS (
    SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, ip,
           count(*) AS request_count, avg(response_time) AS avg_response_time
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws FROM access_logs)
    GROUP BY ws, ip
)
SELECT * FROM features
