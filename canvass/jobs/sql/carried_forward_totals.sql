WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
), spans AS (
    SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY precinct ORDER BY ts) AS until
    FROM readings
)
SELECT c.ts,
    sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
    sum(cobalt)::BIGINT AS cobalt,
    count(*) AS precincts, count(*) FILTER (s.ts < c.ts) AS carried
FROM (SELECT DISTINCT ts FROM readings) c JOIN spans s ON s.ts <= c.ts AND c.ts < s.until
GROUP BY c.ts
