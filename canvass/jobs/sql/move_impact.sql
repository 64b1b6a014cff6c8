WITH anchors AS (
    SELECT precinct, ts, count(*) AS n, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed GROUP BY precinct, ts
), valid AS (
    SELECT r.*, lower(from_candidate) AS giver,
        vote_num::BIGINT * if(giver = 'cobalt', 1, -1) AS to_amber
    FROM move_requests r JOIN anchors USING (precinct, ts)
    WHERE giver IN ('amber', 'cobalt') AND vote_num >= 1 AND n = 1
      AND (vote_num > if(giver = 'cobalt', cobalt, amber)) IS NOT TRUE
), touched AS (
    SELECT request_id, count(*) AS rows_changed,
        count(*) FILTER (if(giver = 'cobalt', cobalt, amber)::BIGINT - vote_num < 0)
            AS rows_negative
    FROM valid m JOIN vote_feed f ON f.precinct = m.precinct AND f.ts >= m.ts
    GROUP BY request_id
), newest AS (
    SELECT DISTINCT ON (precinct) precinct, amber, cobalt FROM vote_feed
    ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC
)
SELECT request_id, precinct, rows_changed, rows_negative,
    CASE WHEN amber > cobalt THEN 'Amber' WHEN cobalt > amber THEN 'Cobalt' ELSE 'Tied' END
        AS winner_before,
    CASE WHEN amber + to_amber > cobalt - to_amber THEN 'Amber'
        WHEN cobalt - to_amber > amber + to_amber THEN 'Cobalt' ELSE 'Tied' END AS winner_after
FROM valid JOIN touched USING (request_id) JOIN newest USING (precinct)
