WITH distinct_rows AS (
    SELECT source_file, salary, count(*) AS copies,
           to_json([player, age::VARCHAR, service_time, player_id, contract, info, aav::VARCHAR, salary::VARCHAR,
                    future_salaries, contract_status, team, season::VARCHAR])::VARCHAR AS line
    FROM payroll_players
    GROUP BY ALL
), files AS (
    SELECT source_file, sum(copies)::BIGINT AS row_count, min(copies) AS times_loaded,
           ifnull(sum(salary * copies), 0) AS pay, list(line ORDER BY line) AS content
    FROM distinct_rows
    GROUP BY ALL
)
SELECT source_file, row_count, times_loaded, copy_of,
       if(copy_of IS NULL, pay - pay / times_loaded, pay) AS excess_salary
FROM (
    SELECT *, nullif(first(source_file) OVER (PARTITION BY content ORDER BY length(source_file), source_file),
                     source_file) AS copy_of
    FROM files
)
WHERE copy_of IS NOT NULL OR times_loaded > 1
