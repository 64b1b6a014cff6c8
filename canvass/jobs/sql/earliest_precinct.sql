WITH leaders AS (
    SELECT precinct, ts, totalvotes FROM vote_feed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY totalvotes DESC, precinct NULLS FIRST) = 1
)
SELECT call_id, vote_count, f.*
FROM report_calls c JOIN leaders f ON f.totalvotes > c.vote_count
WHERE report = 'earliest'
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY f.ts) = 1
