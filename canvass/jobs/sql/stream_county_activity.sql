WITH points AS (
    SELECT locality, precinct, ts, max(totalvotes)::BIGINT AS votes FROM vote_feed
    WHERE locality IS NOT NULL AND precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT locality, time_bucket(INTERVAL 6 HOUR, ts) AS window_start, precinct,
        max_by(votes, ts) - min_by(votes, ts) AS change
    FROM points GROUP BY ALL
)
SELECT locality, window_start, count(*) AS precincts, count(*) FILTER (change <> 0) AS active,
    sum(change)::BIGINT AS votes_added
FROM changes GROUP BY ALL
