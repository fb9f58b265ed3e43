-- The 10 busiest clients of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs),
counts AS (
    SELECT l.ip, count(*) AS request_count
    FROM access_logs l, bounds b
    WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
    GROUP BY l.ip
)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, ip ASC NULLS FIRST) AS INTEGER) AS rank,
       ip, request_count
FROM counts
ORDER BY request_count DESC, ip ASC NULLS FIRST
LIMIT 10
