-- Response-time statistics of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs)
SELECT min(l.response_time) AS min_response_time,
       max(l.response_time) AS max_response_time,
       avg(l.response_time) AS avg_response_time,
       stddev_samp(l.response_time) AS stddev_response_time
FROM access_logs l, bounds b
WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
