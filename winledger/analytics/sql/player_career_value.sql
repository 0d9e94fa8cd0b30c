-- uses: player_seasons
SELECT
    player_id, count(*) AS seasons,
    sum(salary::DECIMAL(38, 6))::DOUBLE AS career_salary,
    sum(total_war::DECIMAL(38, 6))::DOUBLE AS career_war,
    if(career_war > 0, career_salary / career_war, NULL) AS dollars_per_war,
    first(season ORDER BY total_war DESC, season) AS best_season,
    rank() OVER (ORDER BY career_war DESC) AS war_rank
FROM player_seasons
GROUP BY player_id
