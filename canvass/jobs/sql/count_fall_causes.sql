WITH readings AS (
    SELECT precinct, ts, totalvotes, amber, cobalt
    FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY totalvotes DESC, amber DESC, cobalt DESC
    ) = 1
), changes AS (
    SELECT *, [totalvotes, amber, cobalt]::BIGINT[] AS counts
    FROM readings
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY precinct ORDER BY ts)
), steps AS (
    SELECT *, lag(counts) OVER w AS peak, coalesce(lag(counts, 2) OVER w, [0, 0, 0]) AS base
    FROM changes WINDOW w AS (PARTITION BY precinct ORDER BY ts)
)
SELECT precinct, ts,
    greatest(peak[1] - totalvotes, peak[2] - amber, peak[3] - cobalt) AS largest_fall,
    CASE
        WHEN totalvotes < 0 OR amber < 0 OR cobalt < 0 THEN 'placeholder'
        WHEN totalvotes = 0 AND amber = 0 AND cobalt = 0 THEN 'reset'
        WHEN totalvotes >= peak[1] AND cobalt >= peak[2] AND amber >= peak[3] THEN 'swap'
        WHEN list_bool_or([
            peak[i] - base[i] >= greatest(base[i], 50)
                AND 2 * (peak[i] - counts[i]) > peak[i] - base[i]
            FOR i IN [1, 2, 3]
        ]) THEN 'spike'
        ELSE 'revision'
    END AS cause
FROM steps WHERE largest_fall > 0
