WITH totals AS (SELECT ts, sum(totalvotes)::BIGINT AS total FROM vote_feed GROUP BY ts),
steps AS (
    SELECT ts, lag(ts) OVER w AS prev_ts, lag(total) OVER w AS prev_total, total
    FROM totals WHERE ts IS NOT NULL WINDOW w AS (ORDER BY ts)
)
SELECT *, prev_total - total AS lost FROM steps WHERE total < prev_total
