"""Dashboard reports: league overview, rosters, leaderboards and value analysis."""
