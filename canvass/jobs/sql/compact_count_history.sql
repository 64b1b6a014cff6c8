WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY precinct ORDER BY ts)
        - row_number() OVER (PARTITION BY precinct, totalvotes, amber, cobalt ORDER BY ts) AS run
    FROM readings
)
SELECT precinct, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY precinct ORDER BY min(ts)) AS valid_to,
    totalvotes, amber, cobalt, count(*) AS readings
FROM numbered GROUP BY precinct, totalvotes, amber, cobalt, run
