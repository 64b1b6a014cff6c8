WITH names AS (
    SELECT ['id', 'ts', 'state', 'locality', 'precinct', 'geo', 'totalvotes', 'amber', 'cobalt',
        'filestamp'] AS names
), combinations AS (
    SELECT determinant, dependent,
        list_position(names, split_part(determinant, ',', 1)) AS first_key,
        list_position(names, split_part(determinant, ',', -1)) AS last_key,
        list_position(names, dependent) AS target
    FROM names, unnest(names) AS d(dependent),
        unnest(['id', 'ts', 'locality', 'precinct', 'geo', 'filestamp', 'precinct,ts'])
            AS k(determinant)
    WHERE target NOT IN (first_key, last_key)
), texts AS (
    SELECT [id, ts::VARCHAR, state, locality, precinct, geo, totalvotes::VARCHAR, amber::VARCHAR,
        cobalt::VARCHAR, filestamp] AS cells
    FROM vote_feed
), pairs AS (
    SELECT determinant, dependent, cells[first_key] AS a, cells[last_key] AS b,
        cells[target] AS value, count(*) AS n
    FROM combinations, texts GROUP BY ALL
), per_key AS (
    SELECT determinant, dependent, a, b, count(*) AS variants, sum(n) - max(n) AS surplus
    FROM pairs GROUP BY ALL
)
SELECT determinant, dependent, count(variants) AS key_count,
    count(*) FILTER (variants > 1) AS violating_keys,
    coalesce(sum(surplus), 0)::BIGINT AS rows_to_remove, violating_keys = 0 AS holds
FROM combinations LEFT JOIN per_key USING (determinant, dependent)
GROUP BY determinant, dependent
