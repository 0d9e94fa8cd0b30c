-- uses: dollars_per_war_qualified
SELECT
    team, season, player_id, player_name, player_type, contract_status, salary, total_war, value_above_market,
    (sum(total_war::DECIMAL(38, 6)) OVER roster)::DOUBLE AS team_war,
    if(team_war > 0, total_war / team_war, NULL) AS war_share,
    round(total_war, 6) = max(round(total_war, 6)) OVER roster AS top_contributor,
    ifnull(round(value_above_market) = max(round(value_above_market)) OVER roster, false) AS best_bargain
FROM dollars_per_war_qualified
WINDOW roster AS (PARTITION BY team, season)
