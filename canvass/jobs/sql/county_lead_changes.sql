WITH leads AS (
    SELECT locality, ts, (sum(coalesce(amber, 0)) - sum(coalesce(cobalt, 0)))::BIGINT AS ahead
    FROM vote_feed WHERE locality IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL HAVING ahead <> 0
)
SELECT locality, ts, lag(ts) OVER w AS prev_ts, if(ahead > 0, 'Amber', 'Cobalt') AS leader,
    abs(ahead) AS margin
FROM leads WINDOW w AS (PARTITION BY locality ORDER BY ts)
QUALIFY (ahead > 0) <> lag(ahead > 0) OVER w
