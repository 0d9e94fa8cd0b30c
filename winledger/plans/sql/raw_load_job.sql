-- uses: raw_rows
SELECT
    table_name, count(season) AS row_count,
    (SELECT count(*) FROM information_schema.columns AS c WHERE c.table_name = names.table_name)::INTEGER
        AS column_count,
    count(season) AS logged_rows, sum(measure) AS measure_total
FROM unnest(['payroll_players', 'payroll_other_payments', 'payroll_summary', 'batting', 'pitching'])
    AS names (table_name)
LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
