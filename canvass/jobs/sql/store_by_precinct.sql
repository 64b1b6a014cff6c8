SELECT
    precinct,
    count(*) FILTER (origin = 'feed') AS feed_rows,
    count(*) FILTER (origin = 'facts') AS fact_rows,
    count(*) FILTER (origin = 'precincts') AS precinct_rows
FROM (
    SELECT precinct, 'feed' AS origin FROM vote_feed
    UNION ALL
    SELECT precinct, 'facts' FROM stored_facts
    UNION ALL
    SELECT precinct, 'precincts' FROM stored_precincts
)
GROUP BY precinct
