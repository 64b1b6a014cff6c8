SELECT DISTINCT precinct, geo, locality, state FROM vote_feed WHERE geo <> ''
