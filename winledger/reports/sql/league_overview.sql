-- uses: team_seasons
SELECT *, row_number() OVER (PARTITION BY season ORDER BY dollars_per_war NULLS LAST, team) AS cost_position
FROM team_seasons
