"""Team mart: cost per WAR by team and season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from winledger.domain import ARBITRATION, GUARANTEED, PRE_ARBITRATION
from winledger.functions import metrics
from winledger.functions.numbers import deterministic_sum
from winledger.operators.joins import left_join
from winledger.operators.ordering import descending, with_ranks

TEAM_SEASON_KEYS = ("team", "season")
TEAM_ATTRIBUTES = ("team_id", "abbreviation", "league", "division")
TAX_ESTIMATE_COLUMN = "luxury_tax_payroll_estimate"

# Maps each total column in the mart to the valuation column it sums.
_TOTAL_SOURCE_COLUMNS = {
    "total_salary": "salary",
    "total_war": "total_war",
    "total_batting_war": "batting_war",
    "total_pitching_war": "pitching_war",
}

# Maps each headcount column in the mart to the (valuation column, value) pair it counts.
_HEADCOUNT_CONDITIONS = {
    "batters": ("player_type", "batter"),
    "pitchers": ("player_type", "pitcher"),
    "two_way_players": ("player_type", "two_way"),
    "guaranteed_contracts": ("contract_status", GUARANTEED),
    "arb_eligible": ("contract_status", ARBITRATION),
    "pre_arb": ("contract_status", PRE_ARBITRATION),
    "mvp_level_players": ("war_tier", "mvp_level"),
    "superstar_players": ("war_tier", "superstar"),
    "all_star_players": ("war_tier", "all_star"),
    "good_players": ("war_tier", "good_player"),
    "solid_starters": ("war_tier", "solid_starter"),
    "role_players": ("war_tier", "role_player"),
    "scrubs": ("war_tier", "scrub"),
    "replacement_or_worse": ("war_tier", "replacement_or_worse"),
}


def roster_composition_aggs() -> list[Column]:
    """Return aggregate expressions that count valuation rows by player type, contract status and WAR tier."""
    return [
        count_if(col(column) == value).alias(name)
        for name, (column, value) in _HEADCOUNT_CONDITIONS.items()
    ]


def aggregate_team_totals(qualified: DataFrame) -> DataFrame:
    """Aggregate salary, WAR and headcounts by team and season."""
    sum_exprs = [
        deterministic_sum(column).alias(name)
        for name, column in _TOTAL_SOURCE_COLUMNS.items()
    ]
    return qualified.groupBy(*TEAM_SEASON_KEYS).agg(
        *sum_exprs, count("*").alias("roster_size"), *roster_composition_aggs()
    )


def with_team_cost_per_war(totals_df: DataFrame) -> DataFrame:
    """Add dollars per WAR and WAR per million dollars, both computed as ratios of team totals."""
    return totals_df.withColumns(
        {
            "dollars_per_war": metrics.cost_per_war("total_salary", "total_war"),
            "war_per_million": metrics.war_per_million("total_war", "total_salary"),
        }
    )


def join_team_dimension(teams_df: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Left join team ID, abbreviation, league and division. These are null for teams missing from ``dim_teams``."""
    return teams_df.join(
        dim_teams.select(col("team_name").alias("team"), *TEAM_ATTRIBUTES),
        "team",
        "left",
    )


def join_tax_estimate(teams_df: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join the luxury tax estimate. A team-season with multiple summaries fans out to one row per summary."""
    joined_df = left_join(
        teams_df,
        [summary.select(*TEAM_SEASON_KEYS, TAX_ESTIMATE_COLUMN)],
        TEAM_SEASON_KEYS,
        left_is_unique=True,
    )
    delta = metrics.tax_salary_delta(TAX_ESTIMATE_COLUMN, "total_salary")
    return joined_df.withColumn("luxury_tax_vs_salary_delta", delta)


def team_seasons(qualified: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Build the team mart without tax estimates or ranks, with exactly one row per team and season."""
    return join_team_dimension(
        with_team_cost_per_war(aggregate_team_totals(qualified)), dim_teams
    )


def extract_team_seasons(team_mart: DataFrame) -> DataFrame:
    """Derive ``team_seasons`` from an existing team mart by dropping tax and rank columns and deduplicating."""
    tax_and_rank_columns = (
        TAX_ESTIMATE_COLUMN,
        "luxury_tax_vs_salary_delta",
        "total_war_rank",
        "efficiency_rank",
    )
    return team_mart.drop(*tax_and_rank_columns).distinct()


def team_war_value(
    qualified: DataFrame, summary: DataFrame, dim_teams: DataFrame
) -> DataFrame:
    """Build the team mart from qualified players: cost per WAR, roster composition, tax estimate and season ranks."""
    teams_df = join_tax_estimate(team_seasons(qualified, dim_teams), summary).select(
        *TEAM_SEASON_KEYS,
        *_TOTAL_SOURCE_COLUMNS,
        "dollars_per_war",
        "roster_size",
        *_HEADCOUNT_CONDITIONS,
        TAX_ESTIMATE_COLUMN,
        *TEAM_ATTRIBUTES,
        "war_per_million",
        "luxury_tax_vs_salary_delta",
    )
    rank_orderings = {
        "total_war_rank": [descending("total_war")],
        "efficiency_rank": [descending("war_per_million")],
    }
    return with_ranks(teams_df, ["season"], rank_orderings)
