-- uses: team_war_value
SELECT DISTINCT season, team, league, division, total_salary, total_war, war_per_million, dollars_per_war
FROM team_war_value
