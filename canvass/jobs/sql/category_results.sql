WITH peaks AS (
    SELECT precinct, max(amber) AS amber, max(cobalt) AS cobalt FROM vote_feed GROUP BY precinct
), totals AS (
    SELECT category, sum(amber)::BIGINT AS total_amber, sum(cobalt)::BIGINT AS total_cobalt
    FROM (VALUES ('Township'), ('Borough'), ('Ward')) AS words(category)
    LEFT JOIN peaks
        ON contains(translate(precinct, upper(category), lower(category)), lower(category))
    GROUP BY category
)
SELECT category,
    CASE WHEN total_amber > total_cobalt THEN 'Amber'
        WHEN total_cobalt > total_amber THEN 'Cobalt' ELSE 'TIE' END AS winner,
    total_amber, total_cobalt, abs(total_amber - total_cobalt) AS diff
FROM totals
