WITH valid AS (
    SELECT * FROM precinct_requests r
    WHERE op = 'update' AND (length(state) > 2 OR length(locality) > 255) IS NOT TRUE
      AND old_precinct IN (SELECT precinct FROM stored_precincts)
      AND (precinct = old_precinct OR (
        precinct NOT IN (SELECT precinct FROM stored_precincts)
        AND NOT EXISTS (SELECT 1 FROM stored_facts f WHERE f.precinct = r.old_precinct)
      ))
), applied AS (
    SELECT * FROM valid r WHERE NOT EXISTS (
        SELECT 1 FROM valid rival WHERE rival.request_id < r.request_id
          AND (rival.old_precinct = r.old_precinct OR rival.precinct = r.precinct)
    )
)
SELECT precinct, geo, locality, state, request_id FROM applied
UNION ALL
SELECT *, NULL FROM stored_precincts WHERE precinct NOT IN (SELECT old_precinct FROM applied)
