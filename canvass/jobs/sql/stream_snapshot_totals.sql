SELECT ts, count(*) AS row_count,
    sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
    sum(cobalt)::BIGINT AS cobalt,
    (sum(totalvotes) - lag(sum(totalvotes)) OVER (ORDER BY ts))::BIGINT AS gain
FROM vote_feed WHERE ts IS NOT NULL GROUP BY ts
