-- Every client's visits, split at pauses of more than 30 minutes.
WITH logs AS (SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM access_logs),
marked AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY ip ORDER BY "timestamp") AS previous FROM logs
),
numbered AS (
    SELECT *, sum(CASE WHEN previous IS NULL OR "timestamp" - previous > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
),
bounded AS (
    SELECT *, min("timestamp") OVER (PARTITION BY ip, visit) AS session_start,
              max("timestamp") OVER (PARTITION BY ip, visit) AS session_end
    FROM numbered
)
SELECT ip, session_start, session_end,
       count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 400) AS failed_requests,
       count(DISTINCT endpoint) AS distinct_endpoints,
       sum(bytes_sent) AS bytes_sent,
       min(endpoint) FILTER (WHERE "timestamp" = session_start) AS entry_endpoint,
       min(endpoint) FILTER (WHERE "timestamp" = session_end) AS exit_endpoint
FROM bounded
GROUP BY ip, session_start, session_end
