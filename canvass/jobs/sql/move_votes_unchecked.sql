WITH anchors AS (
    SELECT precinct, ts, count(*) AS n, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed GROUP BY precinct, ts
), transfers AS (
    SELECT precinct, ts, vote_num::BIGINT * if(lower(from_candidate) = 'cobalt', 1, -1) AS to_amber
    FROM move_requests LEFT JOIN anchors USING (precinct, ts)
    WHERE coalesce(n, 0) < 2
), effects AS (
    SELECT a.precinct, a.ts, count(*) AS n,
        CASE WHEN count(to_amber) = count(*) THEN sum(to_amber)::BIGINT END AS shift
    FROM anchors a JOIN transfers m ON a.precinct = m.precinct AND a.ts >= m.ts
    GROUP BY ALL
)
SELECT f.* REPLACE (
        amber + if(n IS NULL, 0, shift) AS amber, cobalt - if(n IS NULL, 0, shift) AS cobalt
    ), coalesce(n, 0) AS moves
FROM vote_feed f LEFT JOIN effects USING (precinct, ts)
