-- uses: staged_payroll
SELECT player_id, season, team, max(salary) AS pay, max(age) AS age, max(service_time) AS service_time,
       list(contract_status) AS statuses
FROM staged_payroll
WHERE player_id IS NOT NULL AND salary IS NOT NULL
GROUP BY ALL
