-- Windows whose stored request count differs from the request log's.
WITH stored AS (
    SELECT timezone('UTC', "window".start) AS ws, timezone('UTC', "window".end) AS we, endpoint,
           count(*) AS n, sum(request_count) AS requests
    FROM endpoint_metrics GROUP BY ALL
),
logged AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws, endpoint, count(*) AS requests
    FROM access_logs GROUP BY ALL
)
SELECT coalesce(s.ws, l.ws) AS window_start,
       coalesce(s.we, l.ws + INTERVAL 5 MINUTE) AS window_end,
       coalesce(s.endpoint, l.endpoint) AS endpoint,
       coalesce(s.n, 0) AS stored_rows,
       coalesce(s.requests, 0) AS stored_requests,
       coalesce(l.requests, 0) AS logged_requests,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN l.requests IS NULL THEN 'unlogged' ELSE 'different' END AS status
FROM stored s FULL JOIN logged l
  ON s.ws = l.ws AND s.we = l.ws + INTERVAL 5 MINUTE AND s.endpoint IS NOT DISTINCT FROM l.endpoint
WHERE coalesce(s.requests, 0) <> coalesce(l.requests, 0)
