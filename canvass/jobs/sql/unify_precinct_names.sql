WITH names AS (
    SELECT precinct, count(*) AS row_count,
        regexp_replace(trim(lower(strip_accents(precinct)), ' '), ' +', ' ', 'g') AS folded
    FROM vote_feed WHERE precinct IS NOT NULL GROUP BY precinct
), usual AS (
    SELECT precinct AS spelling,
        first(precinct) OVER (PARTITION BY folded ORDER BY row_count DESC, precinct) AS usual_name
    FROM names
)
SELECT f.* REPLACE (usual_name AS precinct) FROM vote_feed f LEFT JOIN usual ON spelling = precinct
