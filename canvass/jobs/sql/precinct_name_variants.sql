WITH names AS (
    SELECT precinct, count(*) AS row_count,
        regexp_replace(trim(lower(strip_accents(precinct)), ' '), ' +', ' ', 'g') AS folded
    FROM vote_feed WHERE precinct IS NOT NULL GROUP BY precinct
)
SELECT precinct,
    first(precinct) OVER (PARTITION BY folded ORDER BY row_count DESC, precinct) AS usual_name,
    row_count, count(*) OVER (PARTITION BY folded) AS spellings
FROM names QUALIFY spellings > 1
