-- uses: dollars_per_war_qualified, dim_players
SELECT *, count(*) AS row_count
FROM (
    SELECT 'dollars_per_war' AS model, player_id, season, team FROM dollars_per_war
    UNION ALL SELECT 'dollars_per_war_qualified', player_id, season, team FROM dollars_per_war_qualified
    UNION ALL SELECT 'stg_batting', idfg::VARCHAR, season, NULL FROM batting
    UNION ALL SELECT 'stg_pitching', idfg::VARCHAR, season, NULL FROM pitching
    UNION ALL SELECT 'dim_players', player_id, NULL, NULL FROM dim_players
)
GROUP BY ALL
HAVING count(*) > 1
