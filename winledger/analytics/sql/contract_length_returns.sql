-- uses: staged_payroll, player_seasons, contract_terms
WITH lengths AS (
    SELECT player_id, season, max(years) AS years
    FROM staged_payroll JOIN contract_terms USING (contract)
    WHERE contract_status = 'Guaranteed'
    GROUP BY ALL
)
SELECT *, if(total_war > 0, total_salary / total_war, NULL) AS dollars_per_war
FROM (
    SELECT years, count(*) AS player_seasons, count(*) FILTER (total_war <= 0) AS winless_seasons,
           sum(salary) AS total_salary, sum(total_war::DECIMAL(38, 6))::DOUBLE AS total_war,
           count(*) FILTER (salary > 60e6) AS flagged_seasons,
           coalesce(sum(salary) FILTER (salary > 60e6), 0) AS flagged_salary
    FROM player_seasons JOIN lengths USING (player_id, season)
    WHERE years > 0
    GROUP BY years
)
