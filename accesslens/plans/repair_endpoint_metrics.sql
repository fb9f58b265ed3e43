-- Stored metrics, with every date that disagrees with the request log computed from the log instead.
WITH stored AS (
    SELECT timezone('UTC', "window".start) AS window_start, timezone('UTC', "window".end) AS window_end, endpoint,
           request_count, avg_response_time, total_requests, response_time_sum, response_time_count, event_date
    FROM endpoint_metrics
),
fresh AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS window_start,
           time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) + INTERVAL 5 MINUTE AS window_end, endpoint,
           count(*) AS request_count, avg(response_time) AS avg_response_time, count(*) AS total_requests,
           sum(response_time) AS response_time_sum, count(response_time) AS response_time_count,
           CAST(time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS DATE) AS event_date
    FROM access_logs GROUP BY ALL
),
counted AS (
    SELECT window_start, window_end, endpoint, sum(request_count) AS requests FROM stored GROUP BY ALL
),
damaged AS (
    SELECT DISTINCT CAST(coalesce(c.window_start, f.window_start) AS DATE) AS day
    FROM counted c FULL JOIN fresh f
      ON c.window_start = f.window_start AND c.window_end = f.window_end AND c.endpoint IS NOT DISTINCT FROM f.endpoint
    WHERE coalesce(c.requests, 0) <> coalesce(f.request_count, 0)
      AND CAST(coalesce(c.window_start, f.window_start) AS DATE) IN (SELECT event_date FROM fresh)
)
SELECT * FROM fresh WHERE event_date IN (SELECT day FROM damaged)
UNION ALL
SELECT * FROM stored WHERE window_start IS NULL OR CAST(window_start AS DATE) NOT IN (SELECT day FROM damaged)
