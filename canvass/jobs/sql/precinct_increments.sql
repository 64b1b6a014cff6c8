WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
)
SELECT precinct, ts, lag(ts) OVER w AS prev_ts,
    totalvotes::BIGINT - lag(totalvotes, 1, 0) OVER w AS total_gain,
    amber::BIGINT - lag(amber, 1, 0) OVER w AS amber_gain,
    cobalt::BIGINT - lag(cobalt, 1, 0) OVER w AS cobalt_gain
FROM readings WINDOW w AS (PARTITION BY precinct ORDER BY ts)
QUALIFY total_gain <> 0 OR amber_gain <> 0 OR cobalt_gain <> 0
