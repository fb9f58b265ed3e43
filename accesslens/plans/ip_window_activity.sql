-- Five-minute activity of the busiest non-NULL client of the 24 hours
-- ending at the newest event time.
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs),
in_range AS (
    SELECT l.* FROM access_logs l, bounds b
    WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
),
target AS (
    SELECT ip FROM in_range WHERE ip IS NOT NULL
    GROUP BY ip ORDER BY count(*) DESC, ip ASC LIMIT 1
),
bucketed AS (
    SELECT r.*, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', r."timestamp")) AS ws
    FROM in_range r JOIN target t ON r.ip = t.ip
)
SELECT ws AS window_start,
       ws + INTERVAL 5 MINUTE AS window_end,
       count(*) AS request_count,
       avg(response_time) AS avg_response_time
FROM bucketed
GROUP BY ws
