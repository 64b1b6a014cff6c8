WITH anchors AS (
    SELECT precinct, ts, count(*) AS n, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed GROUP BY precinct, ts
), screened AS (
    SELECT request_id, precinct,
        CASE
            WHEN precinct IS NULL OR ts IS NULL OR from_candidate IS NULL OR vote_num IS NULL
                THEN 'missing_argument'
            WHEN lower(from_candidate) NOT IN ('amber', 'cobalt') THEN 'wrong_candidate'
            WHEN vote_num < 1 THEN 'not_positive'
            WHEN (precinct IN (SELECT precinct FROM vote_feed)) IS NOT TRUE THEN 'unknown_precinct'
            WHEN (ts IN (SELECT ts FROM vote_feed)) IS NOT TRUE THEN 'unknown_time'
            WHEN n IS DISTINCT FROM 1 THEN 'no_single_anchor'
            WHEN vote_num > if(lower(from_candidate) = 'cobalt', cobalt, amber)
                THEN 'not_enough_votes'
        END AS fault
    FROM move_requests LEFT JOIN anchors USING (precinct, ts)
)
SELECT request_id,
    if(fault IS NULL AND request_id = min(request_id) OVER (PARTITION BY precinct, fault),
        'applied', 'rejected') AS status,
    CASE WHEN status = 'rejected' THEN coalesce(fault, 'batch_conflict') END AS reason
FROM screened
