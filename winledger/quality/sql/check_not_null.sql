-- uses: staged_rows
SELECT
    model,
    unnest(list_where(['player_id', 'player_name', 'team', 'season'],
                      [player_id IS NULL, player_name IS NULL, team IS NULL, season IS NULL])) AS column_name,
    player_id, player_name, team, season
FROM staged_rows
WHERE model IN ('stg_payroll_players', 'stg_batting', 'stg_pitching')
