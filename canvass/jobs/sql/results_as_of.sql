WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
)
SELECT call_id, c.precinct, c.ts, r.ts AS reading_ts, totalvotes, amber, cobalt
FROM report_calls c LEFT JOIN readings r ON r.precinct = c.precinct AND r.ts <= c.ts
WHERE report = 'as_of'
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY r.ts DESC) = 1
