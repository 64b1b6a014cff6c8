WITH latest AS (
    SELECT * FROM vote_feed
    QUALIFY rank() OVER (PARTITION BY precinct ORDER BY ts DESC NULLS LAST) = 1
)
SELECT if(amber > cobalt, 'Amber', 'Cobalt') AS candidate, precinct,
    abs(amber::BIGINT - cobalt) AS diff, greatest(amber, cobalt) AS winner_votes,
    rank() OVER (PARTITION BY candidate ORDER BY diff DESC) AS margin_rank
FROM latest WHERE amber <> cobalt
