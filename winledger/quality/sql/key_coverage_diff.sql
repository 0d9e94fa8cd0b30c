SELECT *, 'missing_in_payroll_summary' AS status
FROM (SELECT team, season FROM payroll_players EXCEPT SELECT team, season FROM payroll_summary)
UNION ALL
SELECT *, 'missing_in_payroll_players'
FROM (SELECT team, season FROM payroll_summary EXCEPT SELECT team, season FROM payroll_players)
