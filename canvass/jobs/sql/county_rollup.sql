WITH kept AS (
    SELECT * FROM vote_feed
    WHERE state IS NOT NULL AND locality IS NOT NULL AND precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, locality, precinct
        ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
)
SELECT CASE grouping(state, locality) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'overall' END
        AS area_level,
    state, locality, count(*) AS precincts,
    sum(totalvotes)::BIGINT AS totalvotes, sum(amber)::BIGINT AS amber,
    sum(cobalt)::BIGINT AS cobalt,
    count(*) FILTER (kept.amber > kept.cobalt) AS amber_won,
    count(*) FILTER (kept.cobalt > kept.amber) AS cobalt_won,
    CASE sign(sum(amber) - sum(cobalt)) WHEN 1 THEN 'Amber' WHEN -1 THEN 'Cobalt' ELSE 'TIE' END
        AS winner
FROM kept GROUP BY ROLLUP (state, locality) HAVING count(*) > 0
