WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
)
SELECT precinct, ts, counter_name, lag(ts) OVER w AS prev_ts, lag(votes) OVER w AS prev_votes, votes
FROM readings UNPIVOT (votes FOR counter_name IN (totalvotes, amber, cobalt))
WINDOW w AS (PARTITION BY precinct, counter_name ORDER BY ts)
QUALIFY votes < prev_votes
