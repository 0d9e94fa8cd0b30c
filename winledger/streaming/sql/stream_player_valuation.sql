-- uses: dollars_per_war
SELECT
    player_id, team, season, contract_status, salary, batting_war, pitching_war, total_war,
    player_type, war_tier, dollars_per_war
FROM dollars_per_war
