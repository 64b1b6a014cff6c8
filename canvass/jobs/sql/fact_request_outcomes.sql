WITH screened AS (
    SELECT *,
        CASE
            WHEN op <> 'delete' AND length(id) > 255 THEN 'bad_value'
            WHEN op <> 'delete' AND day(ts) NOT BETWEEN 3 AND 11 THEN 'day_range'
            WHEN op <> 'delete' AND totalvotes < amber::BIGINT + cobalt THEN 'vote_total'
            WHEN op <> 'insert' AND NOT EXISTS (
                SELECT 1 FROM stored_facts f WHERE f.precinct = r.old_precinct AND f.ts = r.old_ts
            ) THEN 'noop'
            WHEN op <> 'delete' AND precinct IS NOT NULL
                AND precinct NOT IN (SELECT precinct FROM stored_precincts) THEN 'foreign_key'
        END AS fault
    FROM fact_requests r WHERE op IN ('insert', 'update', 'delete')
), settled AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN op <> 'insert'
                AND request_id > min(request_id) OVER (PARTITION BY op, fault, old_precinct, old_ts)
                THEN if(op = 'delete', 'noop', 'batch_conflict')
            ELSE 'applied'
        END AS decision
    FROM screened
)
SELECT request_id, op,
    if(decision IN ('applied', 'noop'), decision, 'rejected') AS status,
    CASE WHEN status = 'rejected' THEN decision END AS reason,
    CASE WHEN status = 'rejected' THEN
        if(op = 'insert', 'insertion', 'update') || ' rejected due to constraint violation'
    END AS message
FROM settled
