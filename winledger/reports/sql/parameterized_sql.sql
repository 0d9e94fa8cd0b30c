-- uses: dollars_per_war_qualified
SELECT team, season, count(*) AS players, sum(salary) AS total_salary, max(total_war) AS best_war
FROM dollars_per_war_qualified
WHERE contract_status = 'Not Yet Eligible For Arb' AND total_war >= 2 AND player_name NOT LIKE '%D''%'
GROUP BY ALL
