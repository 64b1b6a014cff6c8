WITH accepted AS (
    SELECT * FROM fact_requests
    WHERE op = 'delete' OR (
        length(id) > 255 OR day(ts) NOT BETWEEN 3 AND 11 OR totalvotes < amber::BIGINT + cobalt
        OR (precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts))
    ) IS NOT TRUE
), firsts AS (
    SELECT * FROM accepted WHERE op IN ('update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY op, old_precinct, old_ts ORDER BY request_id) = 1
)
SELECT *, NULL::BIGINT AS request_id FROM fact_audit
UNION ALL
SELECT op, ts, id, precinct, totalvotes, amber, cobalt, filestamp, request_id
FROM accepted WHERE op = 'insert'
UNION ALL
SELECT op, f.ts, if(op = 'update', r.id, f.id), f.precinct, f.totalvotes, f.amber, f.cobalt,
    f.filestamp, request_id
FROM stored_facts f JOIN firsts r ON f.precinct = r.old_precinct AND f.ts = r.old_ts
