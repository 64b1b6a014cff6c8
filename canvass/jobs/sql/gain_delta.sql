WITH totals AS (SELECT ts, sum(totalvotes)::BIGINT AS total FROM vote_feed GROUP BY ts),
asked AS (
    SELECT call_id, ts, (SELECT max(t.ts) FROM totals t WHERE t.ts < c.ts) AS prev_ts
    FROM report_calls c WHERE report = 'gain'
)
SELECT c.*, here.total - earlier.total AS gain,
    date_diff('microsecond', prev_ts, c.ts) // 1000000 AS delta_seconds,
    gain / nullif(delta_seconds, 0) AS ratio
FROM asked c LEFT JOIN totals here ON here.ts = c.ts
    LEFT JOIN totals earlier ON earlier.ts = c.prev_ts
