-- Up to its first 01 byte, a sort key holds the letters without their case and accents.
WITH folded AS (
    SELECT
        *,
        regexp_extract(icu_sort_key(precinct, 'en'), '^(..)*?01') AS name,
        regexp_extract(icu_sort_key(locality, 'en'), '^(..)*?01') AS county
    FROM vote_feed
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS history_rows
    FROM folded
    QUALIFY rank() OVER (PARTITION BY name ORDER BY ts DESC NULLS LAST) = 1
)
SELECT
    precinct,
    locality,
    ts,
    totalvotes,
    if(amber > cobalt, 'Amber', if(cobalt > amber, 'Cobalt', 'Tied')) AS winner,
    rank() OVER (ORDER BY totalvotes DESC NULLS LAST) AS ranking,
    rank() OVER (PARTITION BY county ORDER BY totalvotes DESC NULLS LAST) AS county_ranking,
    history_rows
FROM latest
QUALIFY name IS NOT NULL AND row_number() OVER (
    PARTITION BY name
    ORDER BY
        totalvotes DESC NULLS LAST,
        amber DESC NULLS LAST,
        cobalt DESC NULLS LAST,
        precinct DESC,
        locality DESC NULLS LAST
) = 1
