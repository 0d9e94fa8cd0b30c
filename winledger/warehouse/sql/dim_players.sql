-- uses: dollars_per_war
SELECT DISTINCT ON (player_id)
    player_id, player_name,
    max(age) OVER career AS current_age,
    min(season) OVER career AS first_season,
    season AS last_season,
    player_type
FROM dollars_per_war
WHERE player_id IS NOT NULL
WINDOW career AS (PARTITION BY player_id)
ORDER BY player_id, season DESC, player_type DESC NULLS LAST, salary DESC, team, player_name
