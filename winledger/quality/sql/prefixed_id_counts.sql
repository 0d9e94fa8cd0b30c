-- uses: season_coverage
SELECT season, sa_prefixed_players AS prefixed_rows FROM season_coverage WHERE sa_prefixed_players > 0
