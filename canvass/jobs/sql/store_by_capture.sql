SELECT ts, count(*) AS row_count, lead(ts) OVER (ORDER BY ts) AS next_ts
FROM vote_feed
WHERE ts IS NOT NULL
GROUP BY ts
