WITH early AS (
    SELECT precinct, max(totalvotes) AS totalvotes, max(amber) AS amber, max(cobalt) AS cobalt
    FROM vote_feed WHERE ts < '2020-11-05 00:00:00' GROUP BY precinct
), late AS (
    SELECT precinct, min(totalvotes) AS totalvotes, min(amber) AS amber, min(cobalt) AS cobalt
    FROM vote_feed WHERE ts > '2020-11-05 00:00:00' GROUP BY precinct
), extremes(precinct, counter_name, max_before, min_after) AS (
    SELECT precinct, unnest(['totalvotes', 'amber', 'cobalt']),
        unnest([e.totalvotes, e.amber, e.cobalt]), unnest([l.totalvotes, l.amber, l.cobalt])
    FROM early e JOIN late l USING (precinct)
)
SELECT * FROM extremes WHERE (max_before <= min_after) IS NOT TRUE
