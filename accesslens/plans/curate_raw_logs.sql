-- Raw log rows whose event-time text parses, with a UTC timestamp and date.
WITH trimmed AS (
    SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS t FROM raw_logs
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
)
SELECT "timestamp", ip, endpoint, user_agent, status_code, response_time, bytes_sent,
       CAST("timestamp" AS DATE) AS event_date
FROM curated
