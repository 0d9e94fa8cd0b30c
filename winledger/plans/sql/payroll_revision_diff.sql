-- uses: newest_downloads, listed_players
WITH listings AS (
    SELECT false AS is_new, team, season, player_id AS raw_id, salary
    FROM payroll_players SEMI JOIN newest_downloads USING (team, season)
    UNION ALL
    SELECT true, team, season, player_id, salary FROM listed_players SEMI JOIN newest_downloads USING (file_path)
),
players AS (
    SELECT is_new, team, season, regexp_replace(trim(raw_id, ' '), '\.0$', '') AS player_id, max(salary) AS salary
    FROM listings
    WHERE player_id <> '' AND player_id NOT ILIKE 'sa%'
    GROUP BY ALL
)
SELECT
    team, season, player_id,
    CASE WHEN was.is_new IS NULL THEN 'added' WHEN now.is_new IS NULL THEN 'removed' ELSE 'salary_changed' END
        AS change,
    was.salary AS old_salary, now.salary AS new_salary
FROM (FROM players WHERE NOT is_new) AS was
FULL JOIN (FROM players WHERE is_new) AS now USING (team, season, player_id)
WHERE change <> 'salary_changed' OR was.salary IS DISTINCT FROM now.salary
