SELECT DISTINCT precinct, ts, id, totalvotes, amber, cobalt, filestamp
FROM vote_feed
WHERE precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts)
