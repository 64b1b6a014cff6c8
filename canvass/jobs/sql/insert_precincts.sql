SELECT *, NULL::BIGINT AS request_id FROM stored_precincts
UNION ALL
SELECT precinct, geo, locality, state, request_id FROM precinct_requests
WHERE op = 'insert' AND (length(state) > 2 OR length(locality) > 255) IS NOT TRUE
  AND precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts)
QUALIFY row_number() OVER (PARTITION BY precinct ORDER BY request_id) = 1
