WITH clean AS (SELECT DISTINCT * FROM vote_feed WHERE geo <> ''),
rejoined AS (
    SELECT id, ts, state, locality, precinct, geo, totalvotes, amber, cobalt, filestamp
    FROM (SELECT DISTINCT precinct, geo, locality, state FROM clean)
    JOIN (SELECT DISTINCT * EXCLUDE (geo, locality, state) FROM clean) USING (precinct)
), tagged AS (
    SELECT precinct, 'clean' AS tag FROM clean
    UNION ALL SELECT precinct, 'rejoined' FROM rejoined
    UNION ALL SELECT precinct, 'spurious' FROM (FROM rejoined EXCEPT FROM clean)
    UNION ALL SELECT precinct, 'lost' FROM (FROM clean EXCEPT FROM rejoined)
)
SELECT precinct,
    count(*) FILTER (tag = 'clean') AS clean_rows,
    count(*) FILTER (tag = 'rejoined') AS rejoined_rows,
    count(*) FILTER (tag = 'spurious') AS spurious_rows,
    count(*) FILTER (tag = 'lost') AS lost_rows
FROM tagged GROUP BY precinct HAVING spurious_rows + lost_rows > 0
