SELECT * FROM payroll_summary
