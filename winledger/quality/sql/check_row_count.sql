-- uses: check_group_counts
SELECT group_name AS model, actual_count, expected_count, outcome FROM check_group_counts WHERE scope = 'table'
