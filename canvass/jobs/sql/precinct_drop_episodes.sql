WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
), marked AS (
    SELECT *, row_number() OVER w AS position, lead(ts) OVER w AS next_ts,
        max(totalvotes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM readings WINDOW w AS (PARTITION BY precinct ORDER BY ts)
), low AS (
    SELECT *, position - row_number() OVER w AS run
    FROM marked WHERE totalvotes < peak WINDOW w AS (PARTITION BY precinct ORDER BY ts)
)
SELECT precinct, min(ts) AS start_ts, count(*) AS readings, peak,
    peak::BIGINT - min(totalvotes) AS max_lost, last(next_ts ORDER BY ts) AS recovered_ts
FROM low GROUP BY precinct, run, peak
