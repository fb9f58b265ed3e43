-- Per-client summary of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs)
SELECT l.ip,
       count(*) AS total_requests,
       avg(l.response_time) AS avg_response_time,
       100.0 * count(l.status_code) / count(*) AS success_rate,
       100.0 * count(*) FILTER (WHERE l.status_code BETWEEN 200 AND 399) / count(*) AS http_success_rate
FROM access_logs l, bounds b
WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
GROUP BY l.ip
