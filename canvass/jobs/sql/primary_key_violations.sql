SELECT *, count(*) OVER (PARTITION BY precinct) AS n
FROM (SELECT DISTINCT precinct, geo, locality, state FROM vote_feed WHERE geo <> '')
QUALIFY precinct IS NULL OR n > 1
