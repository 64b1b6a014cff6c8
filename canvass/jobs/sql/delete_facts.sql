SELECT * FROM stored_facts f
WHERE NOT EXISTS (
    SELECT 1 FROM fact_requests r
    WHERE op = 'delete' AND f.precinct = r.old_precinct AND f.ts = r.old_ts
)
