-- Response volume per endpoint of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs)
SELECT l.endpoint,
       count(*) AS requests,
       CAST(sum(l.bytes_sent) AS BIGINT) AS bytes_sent,
       avg(l.bytes_sent) AS avg_bytes_sent,
       max(l.bytes_sent) AS max_bytes_sent
FROM access_logs l, bounds b
WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
GROUP BY l.endpoint
