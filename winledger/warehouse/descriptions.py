"""Table and column descriptions, published as metadata with the marts."""

from pyspark.sql.types import StructField, StructType

from winledger.sources.store import COMMENT

MART_DESCRIPTIONS = {
    "dollars_per_war": "One salary that a team paid a player in a season, set against the player's whole season",
    "dollars_per_war_qualified": "One valuation of a player with enough playing time to be judged",
    "team_war_value": "One team's season, summed over its qualified valuations; repeated for each tax summary",
    "dim_players": "One player who was paid in any season",
}

_SHARED_COLUMN_DESCRIPTIONS = {
    "player_id": "The player's id as text, the same in payroll and statistics",
    "team": "The paying team, named as in its workbook",
    "season": "The calendar year of the season",
}

_VALUATION_COLUMN_DESCRIPTIONS = {
    "player_name": "The player's name on the payroll sheet",
    "contract_status": "The payroll sheet that lists the player",
    "salary": "What this team paid the player that season, in dollars",
    "aav": "The contract's average annual value, in dollars",
    "age": "The player's age on the payroll sheet, in years",
    "batting_war": "Wins above replacement as a batter; 0 without batting statistics",
    "pitching_war": "Wins above replacement as a pitcher; 0 without pitching statistics",
    "total_war": "Wins above replacement from batting and pitching together",
    "pa": "Plate appearances",
    "wrc_plus": "Runs created per plate appearance, as an index with 100 for the league",
    "woba": "Weighted on-base average",
    "def_runs": "Fielding runs above average",
    "ip": "Innings pitched",
    "era": "Earned runs per nine innings",
    "fip": "Runs per nine innings as expected from strikeouts, walks and home runs",
    "xfip": "Like fip, with the league's rate of home runs per fly ball",
    "era_minus": "Earned runs as an index with 100 for the league; lower is better",
    "fip_minus": "Fielding-independent runs as an index with 100 for the league; lower is better",
    "player_type": "batter, pitcher or two_way, by the leaderboards that list the player; null for none",
    "league_avg_dollars_per_war": "The season's market rate: the mean cost of a win over all valuations, in dollars",
    "war_tier": "The performance tier, one per whole win from replacement_or_worse to mvp_level",
    "value_above_market": "The wins at the market rate less the salary, in dollars; null without positive wins",
    "dollars_per_war": "Salary per win, in dollars; null without positive wins",
    "aav_per_war": "Average annual value per win, in dollars; null without positive wins",
    "war_per_600_pa": "Total wins, scaled to 600 plate appearances",
    "war_per_180_ip": "Total wins, scaled to 180 innings",
}

_TEAM_COLUMN_DESCRIPTIONS = {
    "total_salary": "The pay of the qualified players, in dollars",
    "total_war": "The wins above replacement of the qualified players",
    "total_batting_war": "The part of the wins that comes from batting",
    "total_pitching_war": "The part of the wins that comes from pitching",
    "dollars_per_war": "Total pay over total wins, in dollars; null without positive wins",
    "roster_size": "The number of qualified valuations",
    "batters": "The number of valuations with batting statistics only",
    "pitchers": "The number of valuations with pitching statistics only",
    "two_way_players": "The number of valuations with both kinds of statistics",
    "guaranteed_contracts": "The number of valuations under a guaranteed contract",
    "arb_eligible": "The number of valuations of players eligible for arbitration",
    "pre_arb": "The number of valuations of players not yet eligible for arbitration",
    "mvp_level_players": "The number of valuations with 6 wins or more",
    "superstar_players": "The number of valuations with 5 to under 6 wins",
    "all_star_players": "The number of valuations with 4 to under 5 wins",
    "good_players": "The number of valuations with 3 to under 4 wins",
    "solid_starters": "The number of valuations with 2 to under 3 wins",
    "role_players": "The number of valuations with 1 to under 2 wins",
    "scrubs": "The number of valuations with 0 to under 1 win",
    "replacement_or_worse": "The number of valuations with negative wins",
    "luxury_tax_payroll_estimate": "The workbook's estimate of the payroll that is taxed, in dollars",
    "team_id": "The team's id in the team list; null for an unknown name",
    "abbreviation": "The team's code in the leaderboards",
    "league": "The team's league, AL or NL",
    "division": "The team's division within its league",
    "war_per_million": "Wins per million dollars of pay; null without positive pay",
    "luxury_tax_vs_salary_delta": "How far the tax estimate exceeds the total pay, in dollars",
    "total_war_rank": "The place within the season by wins, from 1; ties share a place",
    "efficiency_rank": "The place within the season by wins per million, from 1; ties share a place",
}

_PLAYER_COLUMN_DESCRIPTIONS = {
    "player_name": "The name in the player's latest valuation",
    "player_type": "batter, pitcher or two_way in the player's latest valuation",
    "current_age": "The greatest age on any of the player's payroll rows, in years",
    "first_season": "The first season with a salary",
    "last_season": "The last season with a salary",
}

_COLUMN_DESCRIPTIONS_BY_MART = {
    "dollars_per_war": _SHARED_COLUMN_DESCRIPTIONS | _VALUATION_COLUMN_DESCRIPTIONS,
    "dollars_per_war_qualified": _SHARED_COLUMN_DESCRIPTIONS
    | _VALUATION_COLUMN_DESCRIPTIONS,
    "team_war_value": _SHARED_COLUMN_DESCRIPTIONS | _TEAM_COLUMN_DESCRIPTIONS,
    "dim_players": _SHARED_COLUMN_DESCRIPTIONS | _PLAYER_COLUMN_DESCRIPTIONS,
}


def described(mart_name: str, schema: StructType) -> StructType:
    """Return the mart's schema with each description attached as a column comment."""
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                metadata={COMMENT: _COLUMN_DESCRIPTIONS_BY_MART[mart_name][f.name]},
            )
            for f in schema
        ]
    )
