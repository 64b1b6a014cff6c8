WITH docs AS (
    SELECT
        row_number() OVER () AS doc,
        coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT
        doc,
        lang,
        source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT
        lang,
        term,
        1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 3
),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS MATERIALIZED (
    SELECT
        lang,
        source,
        term,
        q,
        count(doc) AS n,
        1 + 1000000000::HUGEINT * (count(doc) + 1)
            // sum(count(doc) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares AS a
    JOIN shares AS b USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares
    WHERE n > 0 AND p > q
)
SELECT
    lang,
    source,
    part,
    item,
    value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
