WITH early AS (
    SELECT precinct, max(totalvotes) AS totalvotes, max(amber) AS amber, max(cobalt) AS cobalt
    FROM vote_feed WHERE ts < '2020-11-05 00:00:00' GROUP BY precinct
), late AS (
    SELECT precinct, min(totalvotes) AS totalvotes, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed WHERE ts > '2020-11-05 00:00:00' GROUP BY precinct
), checks(check_name, examined, violations) AS (
    SELECT 'totals', count(*), count(*) FILTER (totalvotes < amber::BIGINT + cobalt)
    FROM vote_feed
    UNION ALL
    SELECT 'time_range', count(*),
        count(*) FILTER (ts NOT BETWEEN '2020-11-03 00:00:00' AND '2020-11-11 23:59:59')
    FROM vote_feed
    UNION ALL
    SELECT 'monotonic', count(*), count(*) FILTER (
        (e.totalvotes <= l.totalvotes AND e.amber <= l.amber AND e.cobalt <= l.cobalt) IS NOT TRUE
    )
    FROM early e JOIN late l USING (precinct)
)
SELECT check_name,
    if(violations = 0 AND (check_name <> 'monotonic' OR examined > 0), 'TRUE', 'FALSE') AS status,
    examined, violations
FROM checks
