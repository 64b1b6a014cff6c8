WITH clean AS (SELECT DISTINCT * FROM vote_feed WHERE geo <> ''),
latest AS (
    SELECT * FROM vote_feed
    QUALIFY rank() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST) = 1
)
SELECT 'clean' AS output_name, count(*) AS row_count FROM clean
UNION ALL
SELECT 'precincts', count(*) FROM (SELECT DISTINCT precinct, geo, locality, state FROM clean)
UNION ALL
SELECT 'facts', count(*) FROM (SELECT DISTINCT * EXCLUDE (geo, locality, state) FROM clean)
UNION ALL
SELECT 'rankings', count(*) FROM latest
UNION ALL
SELECT 'won', count(*) FROM latest WHERE amber <> cobalt
UNION ALL
SELECT 'timeline', count(DISTINCT ts) FROM vote_feed
UNION ALL
SELECT 'daily', count(DISTINCT ts::DATE) FROM vote_feed
UNION ALL
SELECT 'violations', count(*) FROM vote_feed
WHERE totalvotes < amber::BIGINT + cobalt
   OR ts NOT BETWEEN '2020-11-03 00:00:00' AND '2020-11-11 23:59:59'
