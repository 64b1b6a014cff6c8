WITH clean AS (SELECT DISTINCT * FROM vote_feed WHERE geo <> ''),
precincts AS (SELECT DISTINCT precinct, geo, locality, state FROM clean),
facts AS (SELECT DISTINCT precinct, ts, id, totalvotes, amber, cobalt, filestamp FROM clean)
SELECT *, (SELECT count(*) FROM precincts p WHERE p.precinct = facts.precinct) AS parent_rows
FROM facts
