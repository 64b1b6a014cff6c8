SELECT 'Amber' AS candidate, ts, sum(amber)::BIGINT AS votes FROM vote_feed GROUP BY ts
UNION ALL
SELECT 'Cobalt', ts, sum(cobalt)::BIGINT FROM vote_feed GROUP BY ts
