WITH delivered AS (
    SELECT precinct, ts, id, totalvotes, amber, cobalt, filestamp FROM vote_feed
    WHERE ts IS NOT NULL AND geo <> '' AND precinct IN (SELECT precinct FROM stored_precincts)
    QUALIFY row_number() OVER (
        PARTITION BY precinct, ts
        ORDER BY filestamp DESC, totalvotes DESC, amber DESC, cobalt DESC, id DESC
    ) = 1
), compared AS (
    SELECT f AS old_row, d AS new_row, d.ts IS NOT NULL AND (
        f.totalvotes IS DISTINCT FROM d.totalvotes OR f.amber IS DISTINCT FROM d.amber
        OR f.cobalt IS DISTINCT FROM d.cobalt
    ) AS differs
    FROM stored_facts f LEFT JOIN delivered d ON f.precinct = d.precinct AND f.ts = d.ts
)
SELECT *, 'inserted' AS change_type FROM delivered ANTI JOIN stored_facts USING (precinct, ts)
UNION ALL
SELECT new_row.*, 'updated' FROM compared WHERE differs
UNION ALL
SELECT old_row.*, 'kept' FROM compared WHERE NOT differs
