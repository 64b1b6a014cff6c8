WITH accepted AS (
    SELECT * FROM fact_requests
    WHERE op = 'delete' OR (
        length(id) > 255 OR day(ts) NOT BETWEEN 3 AND 11 OR totalvotes < amber::BIGINT + cobalt
        OR (precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts))
    ) IS NOT TRUE
)
SELECT *, NULL::BIGINT AS request_id FROM stored_facts
UNION ALL
SELECT precinct, ts, id, totalvotes, amber, cobalt, filestamp, request_id
FROM accepted WHERE op = 'insert'
