-- uses: season_coverage
SELECT season, teams FROM season_coverage WHERE table_name = 'payroll_summary'
