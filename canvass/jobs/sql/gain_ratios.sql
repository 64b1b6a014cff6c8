WITH totals AS (SELECT ts, sum(totalvotes)::BIGINT AS total FROM vote_feed GROUP BY ts)
SELECT ts, total AS totalvotes, lag(ts) OVER w AS prev_ts, total - lag(total) OVER w AS gain,
    date_diff('microsecond', prev_ts, ts) // 1000000 AS delta_seconds,
    gain / nullif(delta_seconds, 0) AS ratio
FROM totals WINDOW w AS (PARTITION BY ts IS NULL ORDER BY ts)
