SELECT *, count(*) AS duplicate_count, rank() OVER (PARTITION BY table_name ORDER BY count(*) DESC) AS severity_rank
FROM (
    SELECT 'payroll_players' AS table_name, player_id, team, season, contract_status FROM payroll_players
    UNION ALL SELECT 'payroll_summary', NULL, team, season, NULL FROM payroll_summary
)
GROUP BY table_name, player_id, team, season, contract_status
HAVING duplicate_count > 1
