-- uses: staged_payroll
SELECT source_file, team, season, contract_status, player_name AS player, raw_id AS player_id,
       'service_time' AS column_name, raw_service_time AS raw_text
FROM staged_payroll
WHERE raw_service_time IS NOT NULL AND service_time IS NULL
UNION ALL
SELECT source_file, team, season, contract_status, player_name, raw_id, 'future_salaries', raw_future_salaries
FROM staged_payroll
WHERE raw_future_salaries IS NOT NULL AND later IS NULL
