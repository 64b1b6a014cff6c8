WITH deleted AS (
    SELECT precinct AS name FROM stored_precincts
    INTERSECT
    SELECT old_precinct FROM precinct_requests WHERE op = 'delete'
)
SELECT f.* REPLACE (CASE WHEN name IS NULL THEN precinct END AS precinct),
    name IS NOT NULL AS detached
FROM stored_facts f LEFT JOIN deleted ON name = precinct
