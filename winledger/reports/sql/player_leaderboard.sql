-- uses: dollars_per_war_qualified
SELECT
    rank() OVER (ORDER BY round(total_war, 6) DESC, salary) AS place,
    player_id, player_name, team, season, player_type, war_tier, contract_status,
    salary, total_war, dollars_per_war, value_above_market
FROM dollars_per_war_qualified
WHERE season BETWEEN 2021 AND 2025
  AND war_tier <> 'replacement_or_worse'
  AND contract_status IN ('Guaranteed', 'Eligible For Arb', 'Not Yet Eligible For Arb')
