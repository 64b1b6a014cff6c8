SELECT precinct,
    CASE WHEN amber > cobalt THEN 'Amber' WHEN cobalt > amber THEN 'Cobalt' ELSE 'Tied' END
        AS winner,
    CASE WHEN amber IS NOT NULL AND cobalt IS NOT NULL
        THEN 100 * greatest(amber, cobalt)::DOUBLE / nullif(totalvotes, 0) END AS winning_pct,
    totalvotes
FROM vote_feed WHERE precinct IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY precinct ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC
) = 1
