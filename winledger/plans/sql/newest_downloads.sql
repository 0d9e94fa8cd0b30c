-- uses: file_names
SELECT DISTINCT ON (team, season) team, season, file_path
FROM payroll_sheet_rows
JOIN file_names USING (file_path)
WHERE status = 'ok'
ORDER BY team, season, modified_at DESC, file_path DESC
