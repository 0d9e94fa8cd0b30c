WITH counts AS (
    UNPIVOT (SELECT 'payroll_players' AS table_name,
                    [count(*) - count(COLUMNS(*)), count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))]
             FROM payroll_players)
    ON COLUMNS(* EXCLUDE (table_name))
), payments AS (
    UNPIVOT (SELECT 'payroll_other_payments' AS table_name,
                    [count(*) - count(COLUMNS(*)), count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))]
             FROM payroll_other_payments)
    ON COLUMNS(* EXCLUDE (table_name))
), summaries AS (
    UNPIVOT (SELECT 'payroll_summary' AS table_name,
                    [count(*) - count(COLUMNS(*)), count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))]
             FROM payroll_summary)
    ON COLUMNS(* EXCLUDE (table_name))
)
SELECT table_name, name AS column_name, value[1] AS null_rows, value[2] AS blank_rows
FROM (FROM counts UNION ALL FROM payments UNION ALL FROM summaries)
