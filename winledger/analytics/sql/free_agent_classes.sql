-- uses: staged_payroll, player_seasons
WITH free_years AS (
    SELECT player_id, season, min(try_cast(due.year AS INTEGER)) AS free_year
    FROM (SELECT player_id, season, unnest(later) AS due FROM staged_payroll)
    WHERE due.label = 'FREE AGENT' AND regexp_full_match(due.year, '\d{4}') AND try_cast(due.year AS INTEGER) > season
    GROUP BY ALL
)
SELECT
    season, free_year, count(*) AS players, sum(salary) AS total_salary,
    sum(total_war::DECIMAL(38, 6))::DOUBLE AS total_war,
    first(player_id ORDER BY player_seasons.total_war DESC, player_id) AS top_player_id
FROM player_seasons
JOIN free_years USING (player_id, season)
GROUP BY season, free_year
