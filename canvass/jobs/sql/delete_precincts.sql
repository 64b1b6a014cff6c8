SELECT *, (SELECT count(*) FROM stored_facts f WHERE f.precinct = p.precinct) AS fact_rows
FROM stored_precincts p
WHERE NOT EXISTS (SELECT 1 FROM precinct_requests WHERE op = 'delete' AND old_precinct = p.precinct)
