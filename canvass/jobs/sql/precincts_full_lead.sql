SELECT precinct, 'Amber' AS candidate FROM vote_feed
GROUP BY precinct HAVING count(*) = count(*) FILTER (amber > cobalt)
UNION ALL
SELECT precinct, 'Cobalt' FROM vote_feed
GROUP BY precinct HAVING count(*) = count(*) FILTER (cobalt > amber)
