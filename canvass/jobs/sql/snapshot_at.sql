SELECT * FROM vote_feed WHERE ts IN (SELECT ts FROM report_calls WHERE report = 'snapshot')
