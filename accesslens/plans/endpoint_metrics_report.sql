-- Per-endpoint totals of the stored window metrics lying wholly inside the
-- 24 hours ending at the latest stored window end.
WITH bounds AS (SELECT max(m."window"."end") AS as_of FROM endpoint_metrics m),
rows AS (SELECT m."window".start AS window_start, m."window"."end" AS window_end, m.* FROM endpoint_metrics m)
SELECT endpoint,
       CAST(sum(request_count) AS BIGINT) AS total_requests,
       avg(avg_response_time) AS avg_response_time,
       sum(response_time_sum) / nullif(sum(response_time_count), 0) AS weighted_avg_response_time
FROM rows
WHERE window_start >= (SELECT as_of FROM bounds) - INTERVAL 24 HOUR
  AND window_end <= (SELECT as_of FROM bounds)
GROUP BY endpoint
