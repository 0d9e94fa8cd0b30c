-- uses: file_names
SELECT file_path, source_file, octet_length(file_bytes) AS size_bytes, modified_at, status, team, season
FROM payroll_workbooks
JOIN file_names USING (file_path)
