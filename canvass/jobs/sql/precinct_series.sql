SELECT precinct, rank() OVER (PARTITION BY precinct ORDER BY ts NULLS FIRST) AS seq,
    ts, totalvotes, amber, cobalt
FROM vote_feed WHERE precinct IN (SELECT precinct FROM report_calls WHERE report = 'series')
