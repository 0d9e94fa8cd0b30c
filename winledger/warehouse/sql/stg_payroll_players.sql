-- uses: staged_payroll
SELECT
    player_id, player_name, team, season, contract_status, contract, contract_notes,
    service_time, age, salary, aav,
    len(later)::INTEGER AS future_years,
    [e.amount FOR e IN later IF e.year = (season + 1)::VARCHAR][1] AS next_salary,
    [e.label FOR e IN later IF e.year = (season + 1)::VARCHAR][1] AS next_label,
    source_file
FROM staged_payroll
