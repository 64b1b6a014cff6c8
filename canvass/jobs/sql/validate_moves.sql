WITH anchors AS (
    SELECT precinct, ts, count(*) AS n, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed GROUP BY precinct, ts
), asked AS (SELECT * FROM move_requests LEFT JOIN anchors USING (precinct, ts))
SELECT request_id, 1 AS check_no, 'Wrong Candidate' AS message
FROM asked WHERE lower(from_candidate) NOT IN ('amber', 'cobalt')
UNION ALL
SELECT request_id, 2, 'vote_num should be positive' FROM asked WHERE vote_num < 1
UNION ALL
SELECT request_id, 3, 'Unknown precinct' FROM asked ANTI JOIN vote_feed USING (precinct)
UNION ALL
SELECT request_id, 4, 'Unknown Timestamp' FROM asked ANTI JOIN vote_feed USING (ts)
UNION ALL
SELECT request_id, 5,
    'None or multiple rows matched precinct & Timestamp condition, invalid data, do nothing'
FROM asked WHERE n IS DISTINCT FROM 1
UNION ALL
SELECT request_id, 6, 'Not enough votes'
FROM asked WHERE n = 1 AND vote_num > if(lower(from_candidate) = 'cobalt', cobalt, amber)
