SELECT call_id, ts,
    (SELECT sum(totalvotes)::BIGINT FROM vote_feed f WHERE f.ts = c.ts) AS totalvotes
FROM report_calls c WHERE report = 'total'
