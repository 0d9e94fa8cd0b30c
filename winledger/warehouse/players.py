"""Models at the player and player-season grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from winledger.domain import ARBITRATION, GUARANTEED, PRE_ARBITRATION
from winledger.functions import metrics
from winledger.functions.numbers import ratio, round_to_precision
from winledger.operators.frames import filter_not_null, union_all
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

PLAYER_SEASON_KEYS = ["player_id", "season"]

# Used to resolve conflicts between a player's rows. Earlier entries take precedence.
_TYPE_PRECEDENCE = ("two_way", "pitcher", "batter")
_STATUS_PRECEDENCE = (GUARANTEED, ARBITRATION, PRE_ARBITRATION)
OTHER_STATUS = "Other"


def _rank_by_precedence(column: str, precedence: tuple[str, ...]) -> Column:
    """Return the zero-based index of the column's value in ``precedence``. Nulls and unlisted values rank last."""
    rank_exprs = (
        when(col(column) == value, rank) for rank, value in enumerate(precedence)
    )
    return coalesce(*rank_exprs, lit(len(precedence)))


def player_span_aggs() -> list[Column]:
    """Return aggregate expressions for a player's maximum age and first and last season."""
    season_aggs = [
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    ]
    return [F.max("age").alias("current_age"), *season_aggs]


def latest_player_record_agg() -> Column:
    """Return an aggregate expression for the ``player_name`` and ``player_type`` of a player's latest valuation.

    Ties within a season are broken by player type precedence, then by highest salary.
    """
    type_rank = _rank_by_precedence("player_type", _TYPE_PRECEDENCE)
    return F.min(
        struct(
            -col("season"),
            type_rank,
            -col("salary"),
            "team",
            "player_name",
            "player_type",
        )
    )


def dim_players(valuations: DataFrame) -> DataFrame:
    """Build the player dimension: career span and age, plus the name and player type from the latest valuation.

    Taking the minimum of a sort-key struct finds the latest valuation in a single aggregation, with no window
    or join, so partial aggregation does most of the work before the shuffle.
    """
    return (
        filter_not_null(valuations, "player_id")
        .groupBy("player_id")
        .agg(latest_player_record_agg().alias("latest"), *player_span_aggs())
        .select(
            "player_id",
            "latest.player_name",
            "current_age",
            "first_season",
            "last_season",
            "latest.player_type",
        )
    )


def team_pay(payroll: DataFrame) -> DataFrame:
    """Return the pay per player, season and team, deduplicating by taking the maximum salary."""
    return (
        filter_not_null(payroll, "player_id", "salary")
        .groupBy(*PLAYER_SEASON_KEYS, "team")
        .agg(
            F.max("salary").alias("pay"),
            F.max("age").alias("age"),
            F.max("service_time").alias("service_time"),
            F.min(_rank_by_precedence("contract_status", _STATUS_PRECEDENCE)).alias(
                "status_place"
            ),
        )
    )


def aggregate_season_performance(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Return playing time, WAR and player type per player-season, taking each measure's maximum across duplicates."""
    stats_df = union_all(
        [
            batting.selectExpr(
                *PLAYER_SEASON_KEYS, "true as has_batting", "war as batting_war", "pa"
            ),
            pitching.selectExpr(
                *PLAYER_SEASON_KEYS, "true as has_pitching", "war as pitching_war", "ip"
            ),
        ]
    )
    max_aggs = [
        F.max(name).alias(name)
        for name in stats_df.columns
        if name not in PLAYER_SEASON_KEYS
    ]
    return (
        stats_df.groupBy(*PLAYER_SEASON_KEYS)
        .agg(*max_aggs)
        .select(
            *PLAYER_SEASON_KEYS,
            "pa",
            "ip",
            round_to_precision(metrics.total_war("batting_war", "pitching_war")).alias(
                "total_war"
            ),
            metrics.player_type(col("has_batting"), col("has_pitching")).alias(
                "player_type"
            ),
        )
    )


def _with_performance(
    seasons_df: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Add playing time, WAR and ``qualified`` to a DataFrame that was just grouped by player and season."""
    # Both sides are already partitioned by the join key, so a sort-merge join needs no extra shuffle.
    return seasons_df.join(
        aggregate_season_performance(batting, pitching).hint("merge"),
        PLAYER_SEASON_KEYS,
        "left",
    ).select(
        *seasons_df.columns,
        "pa",
        "ip",
        coalesce("total_war", lit(0.0)).alias("total_war"),
        coalesce(metrics.is_qualified(), lit(False)).alias("qualified"),
    )


def player_seasons(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Return one row per paid player and season across all teams, without double counting salary or WAR."""
    statuses = lit([*_STATUS_PRECEDENCE, OTHER_STATUS])
    season_pay_df = (
        team_pay(payroll)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            F.sum("pay").alias("salary"),
            count("*").alias("teams"),
            F.min(struct(-col("pay"), "team"))["team"].alias("main_team"),
            F.max("age").alias("age"),
            F.max("service_time").alias("service_time"),
            statuses[F.min("status_place")].alias("contract_status"),
        )
    )
    return _with_performance(season_pay_df, batting, pitching)


def team_shares(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame, min_teams: int = 1
) -> DataFrame:
    """Return each paying team's ``share`` of a player-season and the WAR allocated to it.

    Shares are proportional to pay, or equal if no team paid a positive amount. Only player-seasons with at least
    ``min_teams`` paying teams are included.
    """
    team_pay_df = materialize_scratch_table(
        team_pay(payroll).select(*PLAYER_SEASON_KEYS, "team", "pay"), "team-pay"
    )
    weight = greatest("pay", lit(0.0))
    seasons_df = (
        team_pay_df.groupBy(*PLAYER_SEASON_KEYS)
        .agg(count("*").alias("teams"), F.sum(weight).alias("total_weight"))
        .filter(col("teams") >= min_teams)
    )
    share = coalesce(ratio(weight, "total_weight"), 1 / col("teams"))
    return lookup_join(
        team_pay_df,
        _with_performance(seasons_df, batting, pitching),
        PLAYER_SEASON_KEYS,
        "inner",
    ).select(
        *team_pay_df.columns,
        "total_war",
        "qualified",
        share.alias("share"),
        (col("total_war") * share).alias("allocated_war"),
    )
