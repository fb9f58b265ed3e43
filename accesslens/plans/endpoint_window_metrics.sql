-- Five-minute endpoint metrics of the whole curated log.
WITH logs AS (SELECT timezone('UTC', "timestamp") AS "timestamp", endpoint, response_time FROM access_logs)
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
