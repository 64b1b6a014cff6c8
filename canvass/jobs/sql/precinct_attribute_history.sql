WITH kept AS (
    SELECT precinct, ts, geo, locality, state FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL AND geo <> ''
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts ORDER BY geo DESC, locality DESC, state DESC
    ) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY precinct ORDER BY ts)
        - row_number() OVER (PARTITION BY precinct, geo, locality, state ORDER BY ts) AS run
    FROM kept
)
SELECT precinct, row_number() OVER w AS version_no, geo, locality, state,
    min(ts) AS valid_from, lead(min(ts)) OVER w AS valid_to
FROM numbered GROUP BY precinct, geo, locality, state, run
WINDOW w AS (PARTITION BY precinct ORDER BY min(ts))
