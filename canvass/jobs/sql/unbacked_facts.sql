SELECT precinct, ts, totalvotes, amber, cobalt, count(*) AS copies,
    CASE WHEN EXISTS (SELECT 1 FROM vote_feed v WHERE v.precinct = f.precinct AND v.ts = f.ts)
        THEN 'differs' ELSE 'not_in_feed' END AS finding
FROM stored_facts f
WHERE precinct IS NOT NULL AND ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM vote_feed v
    WHERE v.precinct = f.precinct AND v.ts = f.ts AND v.totalvotes IS NOT DISTINCT FROM f.totalvotes
      AND v.amber IS NOT DISTINCT FROM f.amber AND v.cobalt IS NOT DISTINCT FROM f.cobalt
)
GROUP BY precinct, ts, totalvotes, amber, cobalt
