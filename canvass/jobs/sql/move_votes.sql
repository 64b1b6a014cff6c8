WITH anchors AS (
    SELECT precinct, ts, count(*) AS n, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed GROUP BY precinct, ts
), valid AS (
    SELECT r.*, lower(from_candidate) AS giver,
        vote_num::BIGINT * if(giver = 'cobalt', 1, -1) AS to_amber
    FROM move_requests r JOIN anchors USING (precinct, ts)
    WHERE giver IN ('amber', 'cobalt') AND vote_num >= 1 AND n = 1
      AND (vote_num > if(giver = 'cobalt', cobalt, amber)) IS NOT TRUE
), chosen AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY precinct ORDER BY request_id) = 1
)
SELECT f.* REPLACE (
        amber + coalesce(to_amber, 0) AS amber, cobalt - coalesce(to_amber, 0) AS cobalt
    ), request_id
FROM vote_feed f LEFT JOIN chosen m ON f.precinct = m.precinct AND f.ts >= m.ts
