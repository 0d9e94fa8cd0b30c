-- The payroll table once the newest downloads have replaced their team-seasons.
-- uses: newest_downloads, listed_players
SELECT *, 'kept' AS origin FROM payroll_players ANTI JOIN newest_downloads USING (team, season)
UNION ALL BY NAME
SELECT * EXCLUDE (file_path, row_no, future_years, future_total), 'download' AS origin
FROM listed_players SEMI JOIN newest_downloads USING (file_path)
