-- Runs of neighbouring five-minute windows in which an endpoint mostly failed.
WITH logs AS (SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM access_logs),
bad AS (
    SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS ws
    FROM logs GROUP BY ALL
    HAVING count(*) >= 10 AND count(*) FILTER (WHERE status_code >= 400) >= 0.5 * count(*)
),
numbered AS (
    SELECT *, ws - INTERVAL 5 MINUTE * (row_number() OVER (PARTITION BY endpoint ORDER BY ws)) AS run FROM bad
),
incidents AS (
    SELECT endpoint, min(ws) AS incident_start, max(ws) + INTERVAL 5 MINUTE AS incident_end FROM numbered GROUP BY endpoint, run
)
SELECT i.endpoint, i.incident_start, i.incident_end,
       (SELECT count(*) FROM logs l WHERE l.endpoint IS NOT DISTINCT FROM i.endpoint
          AND l."timestamp" >= i.incident_start AND l."timestamp" < i.incident_end) AS requests,
       (SELECT count(*) FROM logs l WHERE l.endpoint IS NOT DISTINCT FROM i.endpoint AND l.status_code >= 400
          AND l."timestamp" >= i.incident_start AND l."timestamp" < i.incident_end) AS failed_requests,
       (SELECT count(DISTINCT ip) FROM logs l WHERE l.endpoint IS NOT DISTINCT FROM i.endpoint AND l.status_code >= 400
          AND l."timestamp" >= i.incident_start AND l."timestamp" < i.incident_end) AS failing_clients,
       (SELECT max("timestamp") FROM logs l WHERE l.endpoint IS NOT DISTINCT FROM i.endpoint AND l.status_code < 400
          AND l."timestamp" < i.incident_start) AS last_success,
       (SELECT count(*) FROM incidents o WHERE o.endpoint IS DISTINCT FROM i.endpoint
          AND o.incident_start < i.incident_end AND o.incident_end > i.incident_start) AS overlapping_incidents
FROM incidents i
