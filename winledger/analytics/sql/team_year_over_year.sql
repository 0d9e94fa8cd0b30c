-- uses: team_seasons
SELECT
    now.team, now.season, now.total_salary, now.total_war,
    round(now.total_salary - max(past.total_salary) FILTER (past.season = now.season - 1), 6) AS salary_change,
    round(now.total_war - max(past.total_war) FILTER (past.season = now.season - 1), 6) AS war_change,
    count(*) AS seasons_in_span,
    if(sum(past.total_salary) > 0, sum(past.total_war) / (sum(past.total_salary) / 1e6), NULL) AS span_war_per_million
FROM team_seasons AS now
JOIN team_seasons AS past ON past.team = now.team AND past.season BETWEEN now.season - 2 AND now.season
GROUP BY now.team, now.season, now.total_salary, now.total_war
