-- uses: sheet_records
SELECT file_path, team, season, this_year AS luxury_tax_payroll_estimate, source_file
FROM sheet_records
WHERE sheet = 'Luxury Tax Payroll Estimate' AND contains(description, 'Estimated Luxury Tax Payroll')
QUALIFY row_no = min(row_no) OVER (PARTITION BY file_path) AND has_season
