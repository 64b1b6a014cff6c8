SELECT ts::DATE AS close_date, ts,
    sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
    sum(cobalt)::BIGINT AS cobalt
FROM vote_feed WHERE ts IN (SELECT max(ts) FROM vote_feed GROUP BY ts::DATE)
GROUP BY ts
