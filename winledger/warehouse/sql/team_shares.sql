-- Each paying team's share of a player's season.
-- uses: team_pay, player_seasons
SELECT player_id, season, team, pay, total_war, qualified,
       ifnull(greatest(pay, 0) / nullif(sum(greatest(pay, 0)) OVER (PARTITION BY player_id, season), 0),
              1 / teams) AS share,
       total_war * share AS allocated_war
FROM team_pay JOIN player_seasons USING (player_id, season)
