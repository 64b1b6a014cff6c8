SELECT totalvotes, amber, cobalt FROM vote_feed WHERE totalvotes = amber::BIGINT + cobalt
