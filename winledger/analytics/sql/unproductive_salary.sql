-- uses: dollars_per_war_qualified
WITH everyone AS (
    SELECT team, season, sum(salary) AS paid, sum(if(player_type IS NULL, salary, 0)) AS no_stats
    FROM dollars_per_war
    GROUP BY ALL
),
regulars AS (
    SELECT team, season,
           sum(salary) FILTER (total_war <= 0) AS winless, sum(salary) FILTER (total_war > 0) AS productive
    FROM dollars_per_war_qualified
    GROUP BY ALL
)
SELECT
    team, season,
    no_stats AS no_stats_salary,
    paid - no_stats - ifnull(winless, 0) - ifnull(productive, 0) AS unqualified_salary,
    ifnull(winless, 0) AS winless_salary,
    ifnull(productive, 0) AS productive_salary,
    paid AS paid_salary,
    if(paid > 0, 1 - productive_salary / paid, NULL) AS unproductive_share
FROM everyone
LEFT JOIN regulars USING (team, season)
