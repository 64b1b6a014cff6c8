WITH latest AS (
    SELECT * FROM vote_feed
    QUALIFY rank() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST) = 1
)
SELECT precinct, totalvotes, rank() OVER (ORDER BY totalvotes DESC NULLS LAST) AS ranking
FROM latest QUALIFY precinct IS NOT NULL
