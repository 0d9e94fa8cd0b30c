-- uses: team_seasons
WITH placed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY war_per_million DESC, season, team) AS best,
        row_number() OVER (ORDER BY war_per_million, season, team) AS worst
    FROM team_seasons
    WHERE war_per_million IS NOT NULL
)
SELECT
    side, place::INTEGER AS position, team, season, total_salary, total_war, war_per_million,
    count(*) OVER (PARTITION BY side, team) AS team_appearances
FROM placed UNPIVOT (place FOR side IN (best, worst))
WHERE place <= 10
