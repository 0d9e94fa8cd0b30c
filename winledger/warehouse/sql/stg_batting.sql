SELECT idfg::VARCHAR AS player_id, * EXCLUDE (idfg) RENAME (name AS player_name, dol AS dollar_value_estimate)
FROM batting
