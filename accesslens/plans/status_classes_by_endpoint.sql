-- Status-class counts and 5xx rate per endpoint of the 24 hours ending at
-- the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs)
SELECT l.endpoint,
       count(*) AS requests,
       count(*) FILTER (WHERE l.status_code BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (WHERE l.status_code BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (WHERE l.status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (WHERE l.status_code BETWEEN 500 AND 599) AS status_5xx,
       100.0 * count(*) FILTER (WHERE l.status_code BETWEEN 500 AND 599) / count(*) AS error_rate
FROM access_logs l, bounds b
WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
GROUP BY l.endpoint
