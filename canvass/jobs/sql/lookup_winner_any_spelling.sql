SELECT call_id, f.ts,
    CASE WHEN amber > cobalt THEN 'Amber' WHEN cobalt > amber THEN 'Cobalt' ELSE 'Tied' END
        AS winner,
    CASE WHEN amber IS NOT NULL AND cobalt IS NOT NULL
        THEN 100 * greatest(amber, cobalt)::DOUBLE / nullif(totalvotes, 0) END AS winning_pct,
    totalvotes
FROM report_calls c JOIN vote_feed f
    ON lower(strip_accents(c.precinct)) = lower(strip_accents(f.precinct))
WHERE report = 'winner'
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY f.ts DESC, totalvotes DESC, amber DESC, cobalt DESC
) = 1
