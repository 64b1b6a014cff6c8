SELECT DISTINCT * FROM vote_feed WHERE geo <> ''
