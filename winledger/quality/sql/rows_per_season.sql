-- uses: season_coverage
SELECT table_name, season, row_count FROM season_coverage WHERE table_name IN ('batting', 'pitching')
