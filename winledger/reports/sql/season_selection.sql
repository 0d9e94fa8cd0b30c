-- uses: dollars_per_war_qualified
WITH offered AS (
    SELECT request, season, list_position(wanted, season) AS wish, count(*) AS row_count
    FROM dollars_per_war_qualified,
         (VALUES ('some', [2022, 1990, 2024]), ('absent', [1990]), ('default', [])) AS requests (request, wanted)
    GROUP BY ALL
)
SELECT
    request, season,
    (row_number() OVER (PARTITION BY request ORDER BY wish NULLS LAST, season DESC))::INTEGER AS position,
    row_count
FROM offered
QUALIFY wish IS NOT NULL OR count(wish) OVER (PARTITION BY request) = 0
