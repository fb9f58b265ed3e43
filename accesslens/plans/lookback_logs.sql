-- Request-log rows of the 24 hours ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs)
SELECT timezone('UTC', l."timestamp") AS "timestamp", l.ip, l.endpoint, l.user_agent,
       l.status_code, l.response_time, l.bytes_sent, l.event_date
FROM access_logs l, bounds b
WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
