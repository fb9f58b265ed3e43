-- Client windows strictly farther than 2.0 from their nearest saved centre.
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
)
SELECT window_start, window_end, ip, request_count, avg_response_time, distance FROM scored WHERE distance > 2.0
