-- uses: team_war_value
SELECT DISTINCT team, season, total_salary, total_war, roster_size, dollars_per_war, war_per_million
FROM team_war_value
