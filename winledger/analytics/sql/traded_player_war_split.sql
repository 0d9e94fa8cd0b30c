-- uses: team_shares
SELECT * EXCLUDE (qualified) FROM team_shares QUALIFY count(*) OVER (PARTITION BY player_id, season) >= 2
