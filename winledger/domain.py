"""Domain constants and thresholds shared by all jobs."""

# Seasons under analysis. The shortened 2020 season is intentionally excluded.
FIRST_SEASON = 2021
LAST_SEASON = 2025
SEASONS = tuple(range(FIRST_SEASON, LAST_SEASON + 1))

# Years recognized as salary columns in a payroll workbook.
CONTRACT_YEARS = tuple(range(2021, 2035))

# Payroll workbook sheet names. A player's contract status is the name of the sheet that lists the player.
GUARANTEED = "Guaranteed"
ARBITRATION = "Eligible For Arb"
PRE_ARBITRATION = "Not Yet Eligible For Arb"
OFF_ROSTER = "No Longer On 40-Man Roster"
CONTRACT_STATUSES = (GUARANTEED, ARBITRATION, PRE_ARBITRATION, OFF_ROSTER)
OTHER_PAYMENTS = "Other Payments"
TAX_PAYMENTS = "Other Luxury Tax Payments"
PAYMENT_SHEETS = (OTHER_PAYMENTS, TAX_PAYMENTS)
TAX_ESTIMATE_SHEET = "Luxury Tax Payroll Estimate"
TAX_ESTIMATE_LINE = "Estimated Luxury Tax Payroll"

# Placeholder labels used in a year's cell when no salary has been agreed for that year.
FREE_AGENT = "FREE AGENT"
STATUS_LABELS = ("Pre-ARB", "ARB 1", "ARB 2", "ARB 3", "ARB 4", FREE_AGENT)

# IDs with this prefix belong to players who have no major-league stats yet.
NO_STATS_ID_PREFIX = "sa"

# Salaries above this threshold are likely data entry errors.
SALARY_CEILING = 60_000_000

# Playing time thresholds for a qualified season (a large enough sample) and for a full season.
QUALIFYING_PA = 100
QUALIFYING_IP = 30
FULL_SEASON_PA = 600
FULL_SEASON_IP = 180

# The two stats tables and the playing time column of each.
STATS_KINDS = ("batting", "pitching")
VOLUME_COLUMN = {"batting": "pa", "pitching": "ip"}
QUALIFYING_VOLUME = {"batting": QUALIFYING_PA, "pitching": QUALIFYING_IP}
FULL_SEASON_VOLUME = {"batting": FULL_SEASON_PA, "pitching": FULL_SEASON_IP}

PLAYER_TYPES = ("batter", "pitcher", "two_way")

# Performance tiers from worst to best, mapped to their WAR lower bounds.
WAR_TIERS = {
    "replacement_or_worse": float("-inf"),
    "scrub": 0.0,
    "role_player": 1.0,
    "solid_starter": 2.0,
    "good_player": 3.0,
    "all_star": 4.0,
    "superstar": 5.0,
    "mvp_level": 6.0,
}

# League structure.
LEAGUES = ("AL", "NL")
DIVISIONS = ("East", "Central", "West")
TEAMS_PER_LEAGUE = 15

# Leaderboard team codes that do not need a match in the team list: the traded-player placeholder and
# the alternative abbreviations of seven teams.
EXEMPT_TEAM_CODES = ("- - -", "SFG", "SDP", "CHW", "WSN", "KCR", "TBR", "ATH")
