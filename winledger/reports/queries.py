"""Dashboard queries over the marts at a warehouse location."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from winledger.domain import (
    ARBITRATION,
    GUARANTEED,
    PRE_ARBITRATION,
    SEASONS,
    WAR_TIERS,
)
from winledger.reports import players, selection, teams
from winledger.warehouse import TABLE_NAMES, Warehouse

_QUALIFIED = "dollars_per_war_qualified"

# By default, the leaderboard shows rostered players at or above replacement level.
_DEFAULT_FILTERS = {
    "seasons": SEASONS,
    "tiers": [tier for tier in WAR_TIERS if tier != "replacement_or_worse"],
    "statuses": [GUARANTEED, ARBITRATION, PRE_ARBITRATION],
}

# One sample request per case: seasons partly available, unavailable and unspecified.
_SEASON_REQUESTS = {"some": [2022, 1990, 2024], "absent": [1990], "default": None}

YOUNG_REGULARS_SQL = """
    SELECT team AS TEAM, season AS SEASON, count(*) AS PLAYERS,
           sum(salary) AS TOTAL_SALARY, max(total_war) AS BEST_WAR
    FROM dollars_per_war_qualified
    WHERE contract_status = ? AND total_war >= ? AND NOT contains(player_name, ?)
    GROUP BY team, season
"""


def league_overview(
    spark: SparkSession, location: str, seasons: Collection[int] | None = None
) -> DataFrame:
    """Return each team's payroll, WAR and efficiency, ordered by cost per WAR within each season."""
    return teams.league_overview(Warehouse(spark, location)["team_seasons"], seasons)


def teams_by_cost(spark: SparkSession, location: str) -> DataFrame:
    """Return the full team mart, sorted by season and cost per WAR."""
    return teams.sort_teams_by_cost(Warehouse(spark, location)["team_war_value"])


def efficiency_top_k(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most and least efficient team-seasons across all seasons."""
    return teams.efficiency_top_k(Warehouse(spark, location)["team_seasons"], k)


def team_drilldown(
    spark: SparkSession,
    location: str,
    team: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Return rosters with each player's share of team WAR, the top contributor and the best bargain."""
    return teams.team_drilldown(Warehouse(spark, location)[_QUALIFIED], team, season)


def player_leaderboard(spark: SparkSession, location: str, **choices) -> DataFrame:
    """Rank qualified players across seasons. ``choices`` override the default filters, sort order and limit.

    Accepted keys are ``seasons``, ``player_types``, ``tiers``, ``teams``, ``statuses``, ``sort`` and ``limit``. The
    default order is WAR descending, then salary ascending.
    """
    return players.player_leaderboard(
        Warehouse(spark, location)[_QUALIFIED], **(_DEFAULT_FILTERS | choices)
    )


def value_analysis(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` bargains and overpays per season.

    They are ranked by value above market, which is only defined for players with positive WAR.
    """
    return players.value_analysis(Warehouse(spark, location)[_QUALIFIED], k)


def display_formats(spark: SparkSession, location: str) -> DataFrame:
    """Return display labels and formatted numbers for every qualified valuation."""
    return players.display_formats(Warehouse(spark, location)[_QUALIFIED])


def season_selection(
    spark: SparkSession,
    location: str,
    requests: Mapping[str, Sequence[int] | None] = _SEASON_REQUESTS,
) -> DataFrame:
    """Return the resolved seasons and row count for each season request.

    A request resolves to the requested seasons that exist, falling back to all seasons so that a page is never empty.
    """
    return selection.resolve_season_requests(
        Warehouse(spark, location)["qualified_valuations"], requests
    )


def parameterized_sql(
    spark: SparkSession,
    location: str,
    statement: str = YOUNG_REGULARS_SQL,
    parameters: Sequence = (PRE_ARBITRATION, 2.0, "D'"),
) -> DataFrame:
    """Run a SQL statement with positional parameters against the marts, views and raw tables that it references.

    Parameters are bound as values, never interpolated. The default statement summarizes each team's young regulars.
    """
    tokens = selection.extract_sql_tokens(statement)
    Warehouse(spark, location).publish_views(tokens.intersection(TABLE_NAMES))
    return selection.parameterized_sql(spark, statement, parameters)
