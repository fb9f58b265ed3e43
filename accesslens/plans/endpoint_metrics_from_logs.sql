-- Five-minute endpoint metrics of the curated log, rolled up per endpoint over
-- the whole windows of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT timezone('UTC', max("timestamp")) AS as_of FROM access_logs),
logs AS (SELECT timezone('UTC', "timestamp") AS "timestamp", endpoint, response_time FROM access_logs),
windows AS (
SELECT ws AS window_start,
       ws + INTERVAL 5 MINUTE AS window_end,
       endpoint,
       count(*) AS request_count,
       sum(response_time) / nullif(count(response_time), 0) AS avg_response_time,
       count(*) AS total_requests,
       sum(response_time) AS response_time_sum,
       count(response_time) AS response_time_count,
       CAST(ws AS DATE) AS event_date
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS ws FROM logs)
GROUP BY ws, endpoint
)
SELECT endpoint,
       CAST(sum(request_count) AS BIGINT) AS total_requests,
       avg(avg_response_time) AS avg_response_time,
       sum(response_time_sum) / nullif(sum(response_time_count), 0) AS weighted_avg_response_time
FROM windows
WHERE window_start >= (SELECT as_of FROM bounds) - INTERVAL 24 HOUR
  AND window_end <= (SELECT as_of FROM bounds)
GROUP BY endpoint
