-- uses: salary_outliers
SELECT * EXCLUDE (reason, source_file, severity_rank) FROM salary_outliers WHERE reason = 'high'
