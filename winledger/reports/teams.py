"""Team reports. ``team_seasons_df`` has one row per team and season, with the team mart's metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from winledger.functions.numbers import deterministic_sum, ratio, round_to_precision
from winledger.operators.frames import filter_by_values, filter_not_null
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import ascending, top_k, with_row_number
from winledger.sources.scratch import materialize_scratch_table


def sort_teams_by_cost(team_mart_df: DataFrame) -> DataFrame:
    """Sort the team mart by season, then by ascending dollars per WAR with nulls last."""
    return team_mart_df.orderBy("season", asc_nulls_last("dollars_per_war"), "team")


def league_overview(
    team_seasons_df: DataFrame, seasons: Collection[int] | None = None
) -> DataFrame:
    """Return each team's salary, WAR and efficiency, ranked within each season by ascending dollars per WAR."""
    teams_df = filter_by_values(team_seasons_df, {"season": seasons}).select(
        "season",
        "team",
        "league",
        "division",
        "total_salary",
        "total_war",
        "war_per_million",
        "dollars_per_war",
    )
    return with_row_number(
        teams_df,
        ["season"],
        [ascending("dollars_per_war"), ascending("team")],
        "cost_position",
    )


def efficiency_top_k(team_seasons_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most and ``k`` least efficient team-seasons, with each team's appearance count per list."""
    output_columns = ["team", "season", "total_salary", "total_war", "war_per_million"]
    stacked_df = filter_not_null(team_seasons_df, "war_per_million").selectExpr(
        *output_columns,
        "stack(2, 'best', -war_per_million, 'worst', war_per_million) as (side, standing)",
    )
    sort_keys = [ascending("standing"), ascending("season"), ascending("team")]
    appearance_count = count("*").over(Window.partitionBy("side", "team"))
    return top_k(stacked_df, ["side"], sort_keys, k, "position").select(
        "side", "position", *output_columns, appearance_count.alias("team_appearances")
    )


def team_drilldown(
    qualified_df: DataFrame, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Return rosters with each player's share of team WAR, flagging the top contributor and the best bargain."""
    filters = {
        name: [value]
        for name, value in (("team", team), ("season", season))
        if value is not None
    }
    roster_keys = ["team", "season"]
    player_columns = ["player_id", "player_name", "player_type", "contract_status"]
    # Materialize so that player values and the roster maxima they are compared with use identical market rates.
    players_df = materialize_scratch_table(
        filter_by_values(qualified_df, filters).select(
            *roster_keys, *player_columns, "salary", "total_war", "value_above_market"
        ),
        "rosters",
    )
    roster_stats_df = players_df.groupBy(*roster_keys).agg(
        deterministic_sum("total_war").alias("team_war"),
        round_to_precision(F.max("total_war")).alias("most_war"),
        F.round(F.max("value_above_market")).alias("most_surplus"),
    )
    is_best_bargain = F.round("value_above_market") == col("most_surplus")
    return lookup_join(players_df, roster_stats_df, roster_keys).select(
        *players_df.columns,
        "team_war",
        ratio("total_war", "team_war").alias("war_share"),
        (round_to_precision("total_war") == col("most_war")).alias("top_contributor"),
        coalesce(is_best_bargain, lit(False)).alias("best_bargain"),
    )
