WITH complete AS (
    SELECT * FROM vote_feed
    WHERE locality IS NOT NULL AND precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
), finals AS (
    SELECT DISTINCT ON (locality, precinct) * FROM complete
    ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC
), early AS (
    SELECT DISTINCT ON (locality, precinct) * FROM complete WHERE ts < '2020-11-05 00:00:00'
    ORDER BY ts DESC, totalvotes DESC, amber DESC, cobalt DESC
)
SELECT locality,
    sum(coalesce(e.amber, 0))::BIGINT AS early_amber,
    sum(coalesce(e.cobalt, 0))::BIGINT AS early_cobalt,
    sum(f.amber::BIGINT - coalesce(e.amber, 0))::BIGINT AS late_amber,
    sum(f.cobalt::BIGINT - coalesce(e.cobalt, 0))::BIGINT AS late_cobalt,
    CASE WHEN early_amber + early_cobalt > 0
        THEN early_amber / (early_amber + early_cobalt) END AS early_share,
    CASE WHEN late_amber + late_cobalt > 0
        THEN late_amber / (late_amber + late_cobalt) END AS late_share,
    count(*) FILTER (
        (e.amber > e.cobalt AND f.cobalt > f.amber) OR (e.cobalt > e.amber AND f.amber > f.cobalt)
    ) AS flipped
FROM finals f LEFT JOIN early e USING (locality, precinct)
GROUP BY locality
