WITH accepted AS (
    SELECT * FROM fact_requests
    WHERE op = 'delete' OR (
        length(id) > 255 OR day(ts) NOT BETWEEN 3 AND 11 OR totalvotes < amber::BIGINT + cobalt
        OR (precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts))
    ) IS NOT TRUE
), updates AS (
    SELECT * FROM accepted WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY old_precinct, old_ts ORDER BY request_id) = 1
)
SELECT r.precinct, r.ts, r.id, r.totalvotes, r.amber, r.cobalt, r.filestamp, r.request_id
FROM stored_facts f JOIN updates r ON f.precinct = r.old_precinct AND f.ts = r.old_ts
UNION ALL
SELECT f.*, NULL
FROM stored_facts f ANTI JOIN updates r ON f.precinct = r.old_precinct AND f.ts = r.old_ts
