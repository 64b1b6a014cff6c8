WITH newest AS (
    SELECT precinct, geo, locality, state FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL AND geo <> ''
    QUALIFY row_number() OVER (
        PARTITION BY precinct ORDER BY ts DESC, geo DESC, locality DESC, state DESC
    ) = 1
)
SELECT n.*,
    CASE
        WHEN p.precinct IS NULL THEN 'inserted'
        WHEN p.geo IS DISTINCT FROM n.geo OR p.locality IS DISTINCT FROM n.locality
            OR p.state IS DISTINCT FROM n.state THEN 'updated'
        ELSE 'kept'
    END AS change_type
FROM newest n LEFT JOIN stored_precincts p ON p.precinct = n.precinct
UNION ALL
SELECT *, 'kept' FROM stored_precincts ANTI JOIN newest USING (precinct)
