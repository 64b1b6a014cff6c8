SELECT DISTINCT precinct, ts, id, totalvotes, amber, cobalt, filestamp
FROM vote_feed WHERE geo <> ''
