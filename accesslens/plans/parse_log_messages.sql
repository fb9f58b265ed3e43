-- Every message's payload read as a JSON object, field by field, with the
-- payload text kept for malformed messages.
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM log_messages
),
j AS (
    SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM m
),
f AS (
    SELECT "partition", "offset", v, is_obj,
        CASE WHEN is_obj THEN json_type(v, '$.timestamp') END AS t_ts,
        CASE WHEN is_obj THEN json_type(v, '$.ip') END AS t_ip,
        CASE WHEN is_obj THEN json_type(v, '$.endpoint') END AS t_ep,
        CASE WHEN is_obj THEN json_type(v, '$.user_agent') END AS t_ua,
        CASE WHEN is_obj THEN json_type(v, '$.status_code') END AS t_sc,
        CASE WHEN is_obj THEN json_type(v, '$.response_time') END AS t_rt,
        CASE WHEN is_obj THEN json_type(v, '$.bytes_sent') END AS t_bs
    FROM j
),
typed AS (
    SELECT "partition", "offset", v, is_obj, t_ts, t_ip, t_ep, t_ua, t_sc, t_rt, t_bs,
        CASE WHEN t_ts IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.timestamp') END AS "timestamp",
        CASE WHEN t_ip IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.ip') END AS ip,
        CASE WHEN t_ep IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.endpoint') END AS endpoint,
        CASE WHEN t_ua IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(v, '$.user_agent') END AS user_agent,
        CASE WHEN t_sc IN ('UBIGINT', 'BIGINT')
                  AND TRY_CAST(json_extract_string(v, '$.status_code') AS BIGINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(v, '$.status_code') AS INTEGER) END AS status_code,
        CASE WHEN t_rt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.response_time') AS DOUBLE) END AS response_time,
        CASE WHEN t_bs IN ('UBIGINT', 'BIGINT')
                  AND TRY_CAST(json_extract_string(v, '$.bytes_sent') AS BIGINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(v, '$.bytes_sent') AS INTEGER) END AS bytes_sent
    FROM f
)
SELECT "partition", "offset", "timestamp", ip, endpoint, user_agent, status_code, response_time, bytes_sent,
    CASE WHEN v IS NULL OR v = '' THEN NULL
         WHEN NOT is_obj THEN v
         WHEN (t_ts IS NOT NULL AND t_ts <> 'NULL' AND "timestamp" IS NULL)
           OR (t_ip IS NOT NULL AND t_ip <> 'NULL' AND ip IS NULL)
           OR (t_ep IS NOT NULL AND t_ep <> 'NULL' AND endpoint IS NULL)
           OR (t_ua IS NOT NULL AND t_ua <> 'NULL' AND user_agent IS NULL)
           OR (t_sc IS NOT NULL AND t_sc <> 'NULL' AND status_code IS NULL)
           OR (t_rt IS NOT NULL AND t_rt <> 'NULL' AND response_time IS NULL)
           OR (t_bs IS NOT NULL AND t_bs <> 'NULL' AND bytes_sent IS NULL)
         THEN v END AS corrupt_record
FROM typed
