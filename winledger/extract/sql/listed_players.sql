-- The rows of the player sheets. Numbers in the JSON may be spelled differently than by Spark.
-- uses: sheet_records
SELECT
    file_path, row_no, player, age, service_time, player_id, contract, info, aav, this_year AS salary,
    later_years AS future_salaries, sheet AS contract_status, team, season, source_file,
    future_years, future_total
FROM sheet_records
WHERE player IS NOT NULL
  AND sheet IN ('Guaranteed', 'Eligible For Arb', 'Not Yet Eligible For Arb', 'No Longer On 40-Man Roster')
