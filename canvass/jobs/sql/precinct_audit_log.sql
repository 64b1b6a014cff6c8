WITH screened AS (
    SELECT *, op = 'update' AND precinct IS DISTINCT FROM old_precinct AS renames,
        CASE
            WHEN op <> 'delete' AND (length(state) > 2 OR length(locality) > 255) THEN 'bad_value'
            WHEN op <> 'insert'
                AND (old_precinct IN (SELECT precinct FROM stored_precincts)) IS NOT TRUE
                THEN 'noop'
            WHEN (op = 'insert' OR renames)
                AND (precinct IS NULL OR precinct IN (SELECT precinct FROM stored_precincts))
                THEN 'primary_key'
            WHEN renames AND old_precinct IN (SELECT precinct FROM stored_facts) THEN 'foreign_key'
        END AS fault
    FROM precinct_requests WHERE op IN ('insert', 'update', 'delete')
), settled AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN op <> 'insert'
                AND request_id > min(request_id) OVER (PARTITION BY op, fault, old_precinct)
                THEN if(op = 'delete', 'noop', 'batch_conflict')
            WHEN op <> 'delete'
                AND request_id > min(request_id) OVER (PARTITION BY op, fault, precinct)
                THEN 'batch_conflict'
            ELSE 'applied'
        END AS decision
    FROM screened
)
SELECT *, NULL::BIGINT AS request_id FROM precinct_audit
UNION ALL
SELECT op, state, locality, precinct, geo, request_id
FROM settled WHERE decision = 'applied' AND op = 'insert'
UNION ALL
SELECT op, p.state, p.locality, p.precinct, p.geo, request_id
FROM settled JOIN stored_precincts p ON p.precinct = old_precinct
WHERE decision = 'applied' AND op <> 'insert'
