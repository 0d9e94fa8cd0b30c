-- The rows of the five raw tables, reduced to what they have in common.
SELECT 'payroll_players' AS table_name, season, team, salary AS measure, source_file, player_id FROM payroll_players
UNION ALL SELECT 'payroll_other_payments', season, team, amount, source_file, NULL FROM payroll_other_payments
UNION ALL SELECT 'payroll_summary', season, team, luxury_tax_payroll_estimate, source_file, NULL FROM payroll_summary
UNION ALL SELECT 'batting', season, team, war, NULL, NULL FROM batting
UNION ALL SELECT 'pitching', season, team, war, NULL, NULL FROM pitching
