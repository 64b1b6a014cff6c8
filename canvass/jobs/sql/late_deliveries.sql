WITH sent AS (
    SELECT locality, ts, max(ts) OVER (PARTITION BY filestamp) AS delivered
    FROM vote_feed WHERE ts IS NOT NULL AND filestamp IS NOT NULL
)
SELECT locality, count(*) AS row_count, count(*) FILTER (ts < delivered) AS late_rows,
    max(date_diff('microsecond', ts, delivered) // 1000000) AS max_delay_seconds
FROM sent GROUP BY locality
