SELECT
    if(salary < 0, 'negative', 'high') AS reason, player, team, season, salary, source_file,
    rank() OVER (PARTITION BY salary < 0 ORDER BY abs(salary) DESC) AS severity_rank
FROM payroll_players
WHERE salary NOT BETWEEN 0 AND 60e6
