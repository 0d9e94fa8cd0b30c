-- uses: team_war_value
SELECT * FROM team_war_value ORDER BY season, dollars_per_war NULLS LAST, team
