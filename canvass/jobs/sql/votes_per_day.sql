WITH closes AS (
    SELECT ts::DATE AS close_date, ts,
        sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
        sum(cobalt)::BIGINT AS cobalt
    FROM vote_feed WHERE ts IN (SELECT max(ts) FROM vote_feed GROUP BY ts::DATE)
    GROUP BY ts
), asked AS (SELECT call_id, day_no FROM report_calls WHERE report = 'per_day')
SELECT call_id, day_no, today.amber - eve.amber AS amber, today.cobalt - eve.cobalt AS cobalt,
    today.totalvotes - eve.totalvotes AS totalvotes, NULL::VARCHAR AS message
FROM asked JOIN closes today ON day(today.close_date) = day_no
    JOIN closes eve ON eve.close_date = today.close_date - 1
WHERE today.close_date BETWEEN '2020-11-04' AND '2020-11-11'
UNION ALL
SELECT *, 0, 0, 0, NULL FROM asked WHERE day_no = 3
UNION ALL
SELECT *, NULL, NULL, NULL, 'Day input incorrect' FROM asked WHERE day_no NOT BETWEEN 3 AND 11
