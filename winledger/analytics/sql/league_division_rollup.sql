-- uses: team_seasons
WITH known AS (
    SELECT * REPLACE (ifnull(league, 'unknown') AS league, ifnull(division, 'unknown') AS division) FROM team_seasons
),
levels AS (
    SELECT 'division' AS level, * FROM known
    UNION ALL SELECT 'league', * REPLACE ('all' AS division) FROM known
    UNION ALL SELECT 'season', * REPLACE ('all' AS league, 'all' AS division) FROM known
),
totals AS (
    SELECT
        level, season, league, division, count(*) AS teams,
        sum(total_salary::DECIMAL(38, 6))::DOUBLE AS total_salary,
        sum(total_war::DECIMAL(38, 6))::DOUBLE AS total_war,
        first(team ORDER BY war_per_million DESC, team) FILTER (war_per_million IS NOT NULL) AS best_team
    FROM levels
    GROUP BY ALL
)
SELECT * EXCLUDE (best_team), if(total_war > 0, total_salary / total_war, NULL) AS dollars_per_war, best_team
FROM totals
