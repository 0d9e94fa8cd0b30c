-- uses: dollars_per_war_qualified
SELECT
    season,
    if(value_above_market > 0, 'bargain', 'overpay') AS side,
    (row_number() OVER (
        PARTITION BY season, value_above_market > 0
        ORDER BY abs(round(value_above_market)) DESC, player_id, team, contract_status, player_name, salary
    ))::INTEGER AS position,
    player_id, player_name, team, contract_status, salary, total_war, value_above_market
FROM dollars_per_war_qualified
WHERE round(value_above_market) <> 0
QUALIFY position <= 20
