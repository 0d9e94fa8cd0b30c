-- uses: raw_rows
SELECT
    table_name, season, count(*) AS row_count, count(DISTINCT team) AS teams,
    if(table_name = 'payroll_players', count(*) FILTER (player_id ILIKE 'sa%'), NULL) AS sa_prefixed_players
FROM raw_rows
GROUP BY table_name, season
