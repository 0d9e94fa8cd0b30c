-- uses: raw_rows
SELECT table_name, (SELECT count(*) FROM raw_rows WHERE raw_rows.table_name = names.table_name) AS row_count
FROM unnest(['batting', 'pitching', 'payroll_players', 'payroll_other_payments', 'payroll_summary'])
    AS names(table_name)
