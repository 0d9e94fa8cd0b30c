-- uses: player_seasons
WITH offers AS (
    SELECT season, player_id, main_team, salary, total_war FROM player_seasons WHERE qualified AND salary > 0
)
FROM offers AS own
WHERE NOT EXISTS (
    FROM offers AS rival
    WHERE rival.season = own.season AND rival.salary <= own.salary AND rival.total_war >= own.total_war
      AND (rival.salary < own.salary OR rival.total_war > own.total_war)
)
