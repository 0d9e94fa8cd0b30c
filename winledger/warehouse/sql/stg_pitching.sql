SELECT idfg::VARCHAR AS player_id, * EXCLUDE (idfg) RENAME (name AS player_name, dollars AS dollar_value_estimate)
FROM pitching
