-- The 10 busiest clients of each UTC day.
WITH counts AS (
    SELECT event_date, ip, count(*) AS request_count
    FROM access_logs
    GROUP BY event_date, ip
),
ranked AS (
    SELECT event_date, ip, request_count,
           CAST(row_number() OVER (PARTITION BY event_date
                                   ORDER BY request_count DESC, ip ASC NULLS FIRST) AS INTEGER) AS rank
    FROM counts
)
SELECT event_date, rank, ip, request_count FROM ranked WHERE rank <= 10
