-- uses: staged_rows
SELECT model, team, count(*) AS row_count, min(season) AS first_season, max(season) AS last_season
FROM staged_rows
WHERE NOT team_is_known
GROUP BY ALL
