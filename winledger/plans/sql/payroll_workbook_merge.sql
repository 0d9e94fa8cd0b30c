-- uses: merged_payroll
SELECT team, season, contract_status, player, player_id, age, salary, aav, source_file, origin FROM merged_payroll
