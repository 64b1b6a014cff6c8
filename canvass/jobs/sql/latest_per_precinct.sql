SELECT * FROM vote_feed
QUALIFY rank() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST) = 1
