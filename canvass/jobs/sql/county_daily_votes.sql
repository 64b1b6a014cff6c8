WITH closes AS (
    SELECT locality, ts::DATE AS close_date, ts AS close_ts,
        sum(coalesce(totalvotes, 0))::BIGINT AS t, sum(coalesce(amber, 0))::BIGINT AS a,
        sum(coalesce(cobalt, 0))::BIGINT AS c
    FROM vote_feed GROUP BY locality, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY locality, ts::DATE)
)
SELECT today.locality, today.close_date, today.close_ts,
    today.t - eve.t AS totalvotes, today.a - eve.a AS amber, today.c - eve.c AS cobalt,
    rank() OVER (PARTITION BY today.close_date ORDER BY totalvotes DESC) AS ranking
FROM closes today JOIN closes eve
    ON eve.locality = today.locality AND eve.close_date = today.close_date - 1
