-- uses: staged_payroll, team_war_value, dim_players
SELECT 'stg_payroll_players' AS model, 'view' AS materialization, count(*) AS row_count, sum(salary) AS measure_total
FROM staged_payroll
UNION ALL SELECT 'stg_payroll_other_payments', 'view', count(*), sum(amount) FROM payroll_other_payments
UNION ALL SELECT 'stg_payroll_summary', 'view', count(*), sum(luxury_tax_payroll_estimate) FROM payroll_summary
UNION ALL SELECT 'stg_batting', 'view', count(*), sum(war) FROM batting
UNION ALL SELECT 'stg_pitching', 'view', count(*), sum(war) FROM pitching
UNION ALL SELECT 'dollars_per_war', 'table', count(*), sum(salary) FROM dollars_per_war
UNION ALL SELECT 'dollars_per_war_qualified', 'table', count(*), sum(salary) FROM dollars_per_war_qualified
UNION ALL SELECT 'team_war_value', 'table', count(*), sum(total_salary) FROM team_war_value
UNION ALL SELECT 'dim_players', 'table', count(*), sum(current_age) FROM dim_players
