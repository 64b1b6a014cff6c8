WITH entries AS (
    SELECT locality, 'precinct' AS target, op, precinct FROM precinct_audit
    UNION ALL
    SELECT locality, 'fact', op, precinct
    FROM fact_audit LEFT JOIN stored_precincts USING (precinct)
)
SELECT locality, target, op, count(*) AS entries, count(DISTINCT precinct) AS precincts
FROM entries GROUP BY ALL
