WITH captures AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS position
    FROM (SELECT DISTINCT ts FROM vote_feed WHERE ts IS NOT NULL)
), spans AS (
    SELECT precinct, min(ts) AS first_ts, max(ts) AS last_ts
    FROM vote_feed WHERE precinct IS NOT NULL GROUP BY precinct
), absences AS (
    SELECT *, position - row_number() OVER (PARTITION BY precinct ORDER BY ts) AS run
    FROM (SELECT * FROM spans JOIN captures ON ts > first_ts)
    ANTI JOIN vote_feed USING (precinct, ts)
)
SELECT precinct, min(ts) AS first_missed, max(ts) AS last_missed, count(*) AS missed,
    last_ts > max(ts) AS resumed
FROM absences GROUP BY precinct, run, last_ts
