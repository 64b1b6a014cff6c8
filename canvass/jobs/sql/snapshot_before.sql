WITH chosen AS (
    SELECT (SELECT max(f.ts) FROM vote_feed f WHERE f.ts < c.ts) AS ts
    FROM report_calls c WHERE report = 'before'
)
SELECT * FROM vote_feed JOIN (SELECT ts, count(*) AS calls FROM chosen GROUP BY ts) USING (ts)
