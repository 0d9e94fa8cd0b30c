-- uses: stg_payroll_players, player_seasons
WITH promises AS (
    SELECT player_id, season + 1 AS season, max(next_salary) AS promised
    FROM stg_payroll_players
    WHERE player_id IS NOT NULL AND next_salary IS NOT NULL AND stg_payroll_players.season < 2025
    GROUP BY 1, 2
)
SELECT season,
       CASE WHEN salary IS NULL THEN 'unpaid'
            WHEN abs(salary - promised) <= 0.01::DOUBLE * abs(promised) THEN 'paid'
            WHEN salary > promised THEN 'raised'
            ELSE 'cut' END AS outcome,
       count(*) AS players, sum(promised) AS promised_salary, ifnull(sum(salary), 0) AS paid_salary
FROM promises LEFT JOIN player_seasons USING (player_id, season)
GROUP BY 1, 2
