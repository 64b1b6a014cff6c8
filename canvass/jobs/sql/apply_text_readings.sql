WITH split AS (
    SELECT
        line_id,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM feed_lines
    WHERE raw_line <> 'id,ts,state,locality,precinct,geo,totalvotes,amber,cobalt,filestamp'
),
typed AS (
    SELECT
        *,
        fields[5] AS precinct,
        CASE
            WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND fields[2] >= '0001'
            THEN try_cast(fields[2] AS TIMESTAMP)
        END AS ts,
        [
            if(regexp_full_match(field, ' *[+-]?\d+ *'), try_cast(field AS INT)::BIGINT, NULL)
            FOR field IN fields[7:9]
        ] AS counts
    FROM split
    WHERE len(fields) = 10
),
judged AS MATERIALIZED (
    SELECT
        line_id,
        precinct,
        ts,
        CASE
            WHEN length(fields[1]) > 255
                OR (fields[2] IS NOT NULL AND ts IS NULL)
                OR list_count(counts) < list_count(fields[7:9])
                THEN 'bad_value'
            WHEN day(ts) NOT BETWEEN 3 AND 11 THEN 'day_range'
            WHEN counts[1] < counts[2] + counts[3] THEN 'vote_total'
            WHEN precinct IS NOT NULL AND precinct NOT IN (SELECT precinct FROM stored_precincts)
                THEN 'foreign_key'
        END AS reason
    FROM typed
),
placed AS (
    SELECT
        *,
        EXISTS (FROM stored_facts AS f WHERE f.precinct = c.precinct AND f.ts = c.ts)
        OR EXISTS (
            FROM judged AS e
            WHERE e.precinct = c.precinct AND e.ts = c.ts AND e.line_id < c.line_id
                AND e.reason IS NULL
        ) AS known
    FROM judged AS c
)
SELECT
    line_id,
    if(known, 'update', 'insert') AS op,
    reason,
    CASE
        WHEN reason IS NOT NULL
        THEN if(known, 'update', 'insertion') || ' rejected due to constraint violation'
    END AS message
FROM placed
