SELECT precinct, ts, totalvotes, amber, cobalt,
    CASE WHEN amber > cobalt THEN 'Amber' WHEN cobalt > amber THEN 'Cobalt' ELSE 'Tied' END
        AS winner,
    min(ts) OVER w AS first_ts, max(totalvotes) OVER w AS peak_total
FROM vote_feed
WHERE precinct IS NOT NULL AND ts IS NOT NULL
  AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
WINDOW w AS (PARTITION BY precinct)
QUALIFY row_number() OVER (w ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC) = 1
