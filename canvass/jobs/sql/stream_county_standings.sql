WITH kept AS (
    SELECT * FROM vote_feed
    WHERE locality IS NOT NULL AND precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct
        ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC, locality DESC
    ) = 1
)
SELECT locality, count(*) AS precincts,
    sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
    sum(cobalt)::BIGINT AS cobalt,
    count(*) FILTER (kept.amber > kept.cobalt) AS amber_leads,
    count(*) FILTER (kept.cobalt > kept.amber) AS cobalt_leads
FROM kept GROUP BY locality
