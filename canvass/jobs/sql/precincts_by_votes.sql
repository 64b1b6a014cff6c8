WITH asked AS (
    SELECT DISTINCT ts, name AS category
    FROM report_calls JOIN (VALUES ('ALL'), ('Amber'), ('Cobalt')) AS known(name)
        ON lower(category) = lower(name)
    WHERE report = 'by_votes'
)
SELECT ts, category, precinct,
    CASE category WHEN 'ALL' THEN totalvotes WHEN 'Amber' THEN amber ELSE cobalt END AS votes,
    rank() OVER (PARTITION BY ts, category ORDER BY votes NULLS FIRST) AS position
FROM asked JOIN vote_feed USING (ts)
