SELECT 'totals' AS rule_name, * FROM vote_feed WHERE totalvotes < amber::BIGINT + cobalt
UNION ALL
SELECT 'time_range', * FROM vote_feed
WHERE ts NOT BETWEEN '2020-11-03 00:00:00' AND '2020-11-11 23:59:59'
