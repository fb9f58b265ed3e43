-- Summary of the busiest non-NULL client of the 24 hours ending at the
-- newest event time (the client the job reports on when none is given).
WITH bounds AS (SELECT max("timestamp") AS as_of FROM access_logs),
in_range AS (
    SELECT l.* FROM access_logs l, bounds b
    WHERE l."timestamp" BETWEEN b.as_of - INTERVAL 24 HOUR AND b.as_of
),
target AS (
    SELECT ip FROM in_range WHERE ip IS NOT NULL
    GROUP BY ip ORDER BY count(*) DESC, ip ASC LIMIT 1
)
SELECT t.ip,
       count(r.ip) AS total_requests,
       avg(r.response_time) AS avg_response_time,
       100.0 * count(r.status_code) / nullif(count(r.ip), 0) AS success_rate,
       100.0 * count(r.ip) FILTER (WHERE r.status_code BETWEEN 200 AND 399) / nullif(count(r.ip), 0) AS http_success_rate
FROM target t LEFT JOIN in_range r ON r.ip = t.ip
GROUP BY t.ip
