-- What the name of each downloaded workbook tells.
WITH parts AS (
    SELECT
        file_path,
        string_split(file_path, '/')[-1] AS source_file,
        regexp_extract(source_file[:-6], '20[0-9][0-9]') AS year_text,
        regexp_extract(source_file[:-6], '^[^-_]*') AS team_text,
        CASE WHEN NOT ends_with(source_file, '.xlsx') THEN 'ignored'
             WHEN year_text = '' THEN 'no_season'
             WHEN team_text = '' THEN 'no_team'
             ELSE 'ok' END AS status
    FROM (SELECT file_path FROM payroll_workbooks UNION SELECT file_path FROM payroll_sheet_rows)
)
SELECT file_path, source_file, status,
       if(status = 'ok', team_text, NULL) AS team, if(status = 'ok', year_text, NULL)::INTEGER AS season
FROM parts
