-- uses: dim_players
SELECT model, column_name, repeated_value, count(*) AS row_count
FROM (
    SELECT 'dim_teams' AS model, unnest(['team_id', 'team_name', 'abbreviation']) AS column_name,
           unnest([team_id, team_name, abbreviation]) AS repeated_value
    FROM dim_teams
    UNION ALL
    SELECT 'dim_players', 'player_id', player_id FROM dim_players
)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
