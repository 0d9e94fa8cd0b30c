-- uses: raw_rows
SELECT
    table_name, source_file, count(*) AS rows_loaded,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, source_file) AS position
FROM raw_rows
WHERE table_name LIKE 'payroll%'
GROUP BY table_name, source_file
