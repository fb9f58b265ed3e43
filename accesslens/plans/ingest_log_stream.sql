-- Every topic message parsed into the seven raw log fields.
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
)
SELECT * FROM parsed
