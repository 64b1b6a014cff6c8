WITH latest AS (
    SELECT * FROM vote_feed
    QUALIFY rank() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST) = 1
)
SELECT 'Amber' AS candidate, count(*) AS precincts_won FROM latest WHERE amber > cobalt
UNION ALL
SELECT 'Cobalt', count(*) FROM latest WHERE cobalt > amber
