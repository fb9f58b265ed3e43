-- Client windows farther than 2.0 from every saved centre, with the requests behind them.
WITH features AS (
    SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, ip,
           count(*) AS request_count, avg(response_time) AS avg_response_time
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws FROM access_logs)
    GROUP BY ws, ip
),
scored AS (
    SELECT window_start, window_end, ip, request_count, avg_response_time, cluster_id, distance
    FROM (
        SELECT f.*, c.cluster_id,
               sqrt((CAST(f.request_count AS DOUBLE) - c.request_count) * (CAST(f.request_count AS DOUBLE) - c.request_count)
                    + (f.avg_response_time - c.avg_response_time) * (f.avg_response_time - c.avg_response_time)) AS distance,
               row_number() OVER (PARTITION BY f.window_start, f.ip
                                  ORDER BY sqrt((CAST(f.request_count AS DOUBLE) - c.request_count) * (CAST(f.request_count AS DOUBLE) - c.request_count)
                                                + (f.avg_response_time - c.avg_response_time) * (f.avg_response_time - c.avg_response_time)),
                                           c.cluster_id) AS pick
        FROM features f, kmeans_centres c
        WHERE f.avg_response_time IS NOT NULL
    )
    WHERE pick = 1
),
logs AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws FROM access_logs)
SELECT s.*  EXCLUDE (cluster_id),
       (SELECT count(*) FROM logs l WHERE l.ws = s.window_start AND l.ip IS NOT DISTINCT FROM s.ip AND l.status_code >= 400) AS failed_requests,
       (SELECT count(DISTINCT endpoint) FROM logs l WHERE l.ws = s.window_start AND l.ip IS NOT DISTINCT FROM s.ip) AS distinct_endpoints,
       (SELECT count(DISTINCT user_agent) FROM logs l WHERE l.ws = s.window_start AND l.ip IS NOT DISTINCT FROM s.ip) AS distinct_user_agents,
       t.endpoint AS top_endpoint,
       (SELECT max(response_time) FROM logs l WHERE l.ws = s.window_start AND l.ip IS NOT DISTINCT FROM s.ip) AS max_response_time,
       (SELECT avg(f.request_count) FROM features f WHERE f.ip IS NOT DISTINCT FROM s.ip AND f.window_start <> s.window_start) AS usual_request_count
FROM scored s
LEFT JOIN (
    SELECT ws, ip, endpoint, row_number() OVER (PARTITION BY ws, ip ORDER BY count(*) DESC, endpoint) AS place
    FROM logs WHERE endpoint IS NOT NULL GROUP BY ws, ip, endpoint
) t ON t.ws = s.window_start AND t.ip IS NOT DISTINCT FROM s.ip AND t.place = 1
WHERE s.distance > 2.0
