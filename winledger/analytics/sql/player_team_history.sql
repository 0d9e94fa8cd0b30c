-- uses: staged_payroll
WITH stints AS (
    SELECT player_id, team, season, max(salary) AS pay FROM staged_payroll WHERE player_id IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT player_id, team, season FROM stints EXCEPT SELECT player_id, team, season + 1 FROM stints
),
spells AS (
    SELECT player_id, team, starts.season AS first_season, max(stints.season) AS last_season, sum(pay) AS salary_paid
    FROM stints ASOF JOIN starts USING (player_id, team, season)
    GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER (PARTITION BY player_id ORDER BY first_season, last_season, team))::INTEGER AS spell_no,
    last_season = max(last_season) OVER (PARTITION BY player_id) AS is_latest
FROM spells
