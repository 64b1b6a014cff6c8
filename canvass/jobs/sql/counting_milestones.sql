WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
), led AS (
    SELECT *,
        CASE WHEN amber > cobalt THEN 'Amber' WHEN cobalt > amber THEN 'Cobalt' ELSE 'Tied' END
            AS leader
    FROM readings
), finals AS (
    SELECT precinct, max_by(totalvotes, ts) AS final_total, max_by(leader, ts) AS winner
    FROM led GROUP BY precinct
), joined AS (
    SELECT *, max(ts) FILTER (leader <> winner) OVER (PARTITION BY precinct) AS last_behind
    FROM led JOIN finals USING (precinct) WHERE final_total > 0
)
SELECT precinct, final_total,
    min(ts) FILTER (totalvotes >= 0.5 * final_total) AS half_ts,
    min(ts) FILTER (totalvotes >= 0.9 * final_total) AS ninety_ts,
    winner,
    min(ts) FILTER (winner <> 'Tied' AND (last_behind IS NULL OR ts > last_behind)) AS decided_ts
FROM joined GROUP BY precinct, final_total, winner
