WITH RECURSIVE labels AS (
    SELECT DISTINCT precinct, geo FROM vote_feed WHERE precinct IS NOT NULL
), links AS (
    SELECT DISTINCT a.precinct AS here, b.precinct AS there
    FROM labels a JOIN labels b ON a.geo = b.geo WHERE trim(a.geo, ' ') <> ''
), reached(precinct, other) AS (
    SELECT precinct, precinct FROM labels
    UNION
    SELECT precinct, there FROM reached JOIN links ON other = here
)
SELECT precinct, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY precinct
