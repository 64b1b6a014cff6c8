WITH captures AS (
    SELECT locality, ts, count(*) AS n,
        ts > lag(ts) OVER (PARTITION BY locality ORDER BY ts) + INTERVAL 2 HOUR AS after_pause
    FROM vote_feed WHERE locality IS NOT NULL AND ts IS NOT NULL GROUP BY locality, ts
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY locality ORDER BY ts) AS session_no
    FROM captures
)
SELECT locality, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS row_count
FROM numbered GROUP BY locality, session_no
