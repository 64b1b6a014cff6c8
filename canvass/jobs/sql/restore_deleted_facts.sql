SELECT DISTINCT precinct, ts, id, totalvotes, amber, cobalt, filestamp,
    CASE
        WHEN precinct IS NULL OR ts IS NULL THEN 'no_key'
        WHEN EXISTS (SELECT 1 FROM stored_facts f WHERE f.precinct = a.precinct AND f.ts = a.ts)
            THEN 'present'
        WHEN length(id) > 255 OR day(ts) NOT BETWEEN 3 AND 11 OR totalvotes < amber::BIGINT + cobalt
            OR precinct NOT IN (SELECT precinct FROM stored_precincts) THEN 'rejected'
        ELSE 'restored'
    END AS status
FROM fact_audit a WHERE op = 'delete'
