SELECT precinct, geo, state, locality FROM vote_feed
