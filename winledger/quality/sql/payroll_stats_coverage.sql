-- uses: staged_payroll
WITH paid AS (
    SELECT player_id, season, sum(salary) AS pay FROM staged_payroll WHERE player_id IS NOT NULL GROUP BY ALL
),
played AS (
    SELECT idfg::VARCHAR AS player_id, season, sum(war::DECIMAL(38, 6)) AS wins
    FROM (SELECT idfg, season, war FROM batting UNION ALL SELECT idfg, season, war FROM pitching)
    GROUP BY ALL
)
SELECT
    season,
    CASE WHEN paid.player_id IS NULL THEN 'stats_only'
         WHEN played.player_id IS NULL THEN 'payroll_only'
         ELSE 'matched' END AS coverage,
    count(*) AS players, ifnull(sum(pay), 0) AS total_salary, ifnull(sum(wins), 0)::DOUBLE AS total_war
FROM paid
FULL JOIN played USING (player_id, season)
GROUP BY ALL
