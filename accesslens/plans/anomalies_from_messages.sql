-- Anomalous client windows of the parsed and curated topic messages.
WITH parsed AS (
    SELECT "timestamp", ip, endpoint, user_agent, status_code, response_time, bytes_sent
    FROM (
        SELECT v,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.timestamp') END) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.timestamp') END AS "timestamp",
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.ip') END) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.ip') END AS ip,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.endpoint') END) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.endpoint') END AS endpoint,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.user_agent') END) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.user_agent') END AS user_agent,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.status_code') END) IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(v, '$.status_code') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(json_extract_string(v, '$.status_code') AS INTEGER) END AS status_code,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.response_time') END) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 THEN CAST(json_extract_string(v, '$.response_time') AS DOUBLE) END AS response_time,
            CASE WHEN (CASE WHEN is_obj THEN json_type(v, '$.bytes_sent') END) IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(v, '$.bytes_sent') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(json_extract_string(v, '$.bytes_sent') AS INTEGER) END AS bytes_sent
        FROM (
            SELECT v, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj
            FROM (SELECT decode(value) AS v FROM log_messages)
        )
    )
),
trimmed AS (
    SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS t FROM parsed
),
split AS (
    SELECT *,
        regexp_full_match(t, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?') AS shaped,
        regexp_extract(t, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 1) AS d,
        regexp_extract(t, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 2) AS tm,
        regexp_extract(t, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$', 3) AS z
    FROM trimmed
),
curated AS (
    SELECT
        TRY_CAST(d || ' ' || tm AS TIMESTAMP)
          - to_minutes(CASE WHEN z IN ('', 'Z') THEN 0
                            ELSE (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 5, 2) AS INTEGER))
                       END) AS "timestamp",
        ip, endpoint, user_agent, status_code, response_time, bytes_sent
    FROM split
    WHERE shaped AND TRY_CAST(d || ' ' || tm AS TIMESTAMP) IS NOT NULL
),
features AS (
    SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, ip,
           count(*) AS request_count, avg(response_time) AS avg_response_time
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS ws FROM curated)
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
