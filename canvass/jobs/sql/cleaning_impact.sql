WITH classed AS (
    SELECT ts, totalvotes,
        CASE
            WHEN coalesce(geo, '') = '' THEN 'blank'
            WHEN row_number() OVER (
                PARTITION BY id, ts, state, locality, precinct, geo, totalvotes, amber, cobalt,
                    filestamp
            ) > 1 THEN 'repeat'
            ELSE 'clean'
        END AS class
    FROM vote_feed
)
SELECT ts,
    count(*) FILTER (class = 'blank') AS blank_rows,
    count(*) FILTER (class = 'repeat') AS repeat_rows,
    count(*) FILTER (class = 'clean') AS clean_rows,
    coalesce(sum(totalvotes) FILTER (class = 'blank'), 0)::BIGINT AS blank_votes,
    coalesce(sum(totalvotes) FILTER (class = 'repeat'), 0)::BIGINT AS repeat_votes,
    coalesce(sum(totalvotes) FILTER (class = 'clean'), 0)::BIGINT AS clean_votes
FROM classed GROUP BY ts
