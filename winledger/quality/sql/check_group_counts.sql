WITH sizes AS (
    SELECT 'table' AS scope, 'dim_teams' AS group_name, count(*) AS actual_count, 30::BIGINT AS expected_count
    FROM dim_teams
    UNION ALL
    SELECT 'league', league, count(team_id), 15
    FROM dim_teams FULL JOIN (VALUES ('AL'), ('NL')) AS leagues (league) USING (league)
    GROUP BY league
)
SELECT
    *,
    CASE WHEN scope = 'league' AND group_name NOT IN ('AL', 'NL') THEN 'unexpected'
         WHEN actual_count = 0 THEN 'missing'
         WHEN actual_count <> expected_count THEN 'wrong_size'
         ELSE 'ok' END AS outcome
FROM sizes
