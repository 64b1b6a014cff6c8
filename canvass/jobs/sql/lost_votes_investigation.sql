WITH totals AS (SELECT ts, sum(totalvotes)::BIGINT AS total FROM vote_feed GROUP BY ts),
steps AS (
    SELECT ts, lag(ts) OVER w AS prev_ts, lag(total) OVER w AS prev_total, total
    FROM totals WHERE ts IS NOT NULL WINDOW w AS (ORDER BY ts)
), sides AS (
    SELECT s.ts, f.precinct, s.prev_ts,
        coalesce(sum(totalvotes) FILTER (f.ts = s.prev_ts), 0)::BIGINT AS prev_votes,
        coalesce(sum(totalvotes) FILTER (f.ts = s.ts), 0)::BIGINT AS votes,
        count(*) FILTER (f.ts = s.prev_ts) AS rows_before,
        count(*) FILTER (f.ts = s.ts) AS rows_after
    FROM steps s JOIN vote_feed f ON f.ts BETWEEN s.prev_ts AND s.ts
    WHERE total < prev_total
    GROUP BY ALL
)
SELECT ts, precinct, prev_ts, prev_votes, votes, prev_votes - votes AS lost,
    CASE WHEN rows_after = 0 THEN 'vanished' WHEN rows_before = 0 THEN 'appeared'
        WHEN rows_before <> rows_after THEN 'row_count' ELSE 'revised' END AS cause
FROM sides WHERE prev_votes <> votes
