SELECT 'precinct' AS dependency, precinct, NULL::TIMESTAMP AS ts,
    count(DISTINCT (geo, state, locality)) AS variants, count(*) AS row_count
FROM vote_feed GROUP BY precinct HAVING variants > 1
UNION ALL
SELECT 'precinct_ts', precinct, ts,
    count(DISTINCT (id, state, locality, geo, totalvotes, amber, cobalt, filestamp)) AS variants,
    count(*)
FROM vote_feed GROUP BY precinct, ts HAVING variants > 1
