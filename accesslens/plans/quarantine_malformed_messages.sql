-- Malformed messages with the reason: not a JSON object, or a field whose
-- JSON value its type rejects. NULL and empty payloads are not malformed.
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
        CASE WHEN is_obj THEN json_type(v, '$.bytes_sent') END AS t_bs,
        CASE WHEN is_obj THEN TRY_CAST(json_extract_string(v, '$.status_code') AS BIGINT) END AS sc,
        CASE WHEN is_obj THEN TRY_CAST(json_extract_string(v, '$.bytes_sent') AS BIGINT) END AS bs
    FROM j
),
flagged AS (
    SELECT "partition", "offset", v AS value,
        CASE WHEN v IS NULL OR v = '' THEN NULL
             WHEN NOT is_obj THEN 'not_json_object'
             WHEN (t_ts IS NOT NULL AND t_ts NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
               OR (t_ip IS NOT NULL AND t_ip NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
               OR (t_ep IS NOT NULL AND t_ep NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
               OR (t_ua IS NOT NULL AND t_ua NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
               OR (t_sc IS NOT NULL AND t_sc <> 'NULL'
                   AND NOT (t_sc IN ('UBIGINT', 'BIGINT') AND coalesce(sc BETWEEN -2147483648 AND 2147483647, false)))
               OR (t_rt IS NOT NULL AND t_rt NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
               OR (t_bs IS NOT NULL AND t_bs <> 'NULL'
                   AND NOT (t_bs IN ('UBIGINT', 'BIGINT') AND coalesce(bs BETWEEN -2147483648 AND 2147483647, false)))
             THEN 'bad_field' END AS reason
    FROM f
)
SELECT "partition", "offset", value, reason FROM flagged WHERE reason IS NOT NULL
