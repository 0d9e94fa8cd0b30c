"""Player valuation marts that compare each salary with the player's WAR for that season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from winledger.domain import (
    FULL_SEASON_IP,
    FULL_SEASON_PA,
    QUALIFYING_IP,
    QUALIFYING_PA,
)
from winledger.functions import metrics
from winledger.functions.numbers import null_to_zero
from winledger.operators.frames import filter_not_null
from winledger.operators.joins import left_join
from winledger.sources.scratch import materialize_scratch_table
from winledger.warehouse.players import PLAYER_SEASON_KEYS

PAYROLL_COLUMNS = (
    "player_id",
    "player_name",
    "team",
    "season",
    "contract_status",
    "salary",
    "aav",
    "age",
)
BATTING_MEASURES = ("pa", "wrc_plus", "woba", "def_runs")
PITCHING_MEASURES = ("ip", "era", "fip", "xfip", "era_minus", "fip_minus")
MARKET_RATE_COLUMN = "league_avg_dollars_per_war"

# Valuation columns required by the team mart and the player registry.
CORE_COLUMNS = (
    *PAYROLL_COLUMNS,
    "batting_war",
    "pitching_war",
    "total_war",
    "pa",
    "ip",
    "player_type",
    "war_tier",
)


def _select_stats_for_join(
    stats: DataFrame, stat_type: str, measures: Sequence[str]
) -> DataFrame:
    """Select the leaderboard columns needed for valuation. Measures missing from the exports are filled with null."""
    measure_exprs = (
        name if name in stats.columns else f"double(null) as {name}"
        for name in measures
    )
    return stats.selectExpr(
        *PLAYER_SEASON_KEYS,
        f"true as has_{stat_type}",
        f"war as {stat_type}_war",
        *measure_exprs,
    )


def join_payroll_with_stats(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Left join staged payroll rows that have a salary to the player's stats for that season.

    Team is not part of the join key, so a traded player's full-season stats appear under every team that
    paid them. Rows without matching stats are kept, with zero WAR and no player type.
    """
    salaried_df = filter_not_null(payroll, "salary").select(*PAYROLL_COLUMNS)
    stats_dfs = [
        _select_stats_for_join(batting, "batting", BATTING_MEASURES),
        _select_stats_for_join(pitching, "pitching", PITCHING_MEASURES),
    ]
    return left_join(salaried_df, stats_dfs, PLAYER_SEASON_KEYS).select(
        *PAYROLL_COLUMNS,
        null_to_zero("batting_war").alias("batting_war"),
        null_to_zero("pitching_war").alias("pitching_war"),
        metrics.total_war("batting_war", "pitching_war").alias("total_war"),
        *BATTING_MEASURES,
        *PITCHING_MEASURES,
        metrics.player_type(col("has_batting"), col("has_pitching")).alias(
            "player_type"
        ),
    )


def compute_market_rates(payroll_stats_df: DataFrame) -> DataFrame:
    """Compute each season's market rate as the mean cost per WAR of all rows with positive WAR."""
    return payroll_stats_df.groupBy("season").agg(
        avg(metrics.cost_per_war("salary", "total_war")).alias(MARKET_RATE_COLUMN)
    )


def extract_market_rates(valuations: DataFrame) -> DataFrame:
    """Extract each season's precomputed market rate from the valuation mart."""
    return valuations.groupBy("season").agg(
        F.max(MARKET_RATE_COLUMN).alias(MARKET_RATE_COLUMN)
    )


def join_market_rate(payroll_stats_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the season's market rate to every row.

    Broadcasting is safe: payroll seasons are years from 2000 to 2099 parsed from file names, so there are
    at most 100 rates.
    """
    return payroll_stats_df.join(broadcast(rates_df), "season", "left").select(
        *payroll_stats_df.columns, MARKET_RATE_COLUMN
    )


def plain_valuations(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Build the ``dollars_per_war`` rows with WAR tier and cost per WAR, in one pass as no market rate is needed."""
    return join_payroll_with_stats(payroll, batting, pitching).withColumns(
        {
            "war_tier": metrics.war_tier("total_war"),
            "dollars_per_war": metrics.cost_per_war("salary", "total_war"),
        }
    )


def dollars_per_war(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Compute cost per WAR, market rate, surplus value and WAR tier for every payroll row with a salary.

    The join is materialized so it runs only once for both the output rows and the market rate aggregation,
    which reads just three of its columns.
    """
    payroll_stats_df = materialize_scratch_table(
        join_payroll_with_stats(payroll, batting, pitching), "matched"
    )
    return join_market_rate(
        payroll_stats_df, compute_market_rates(payroll_stats_df)
    ).withColumns(
        {
            "war_tier": metrics.war_tier("total_war"),
            "value_above_market": metrics.value_above_market(
                MARKET_RATE_COLUMN, "total_war", "salary"
            ),
            "dollars_per_war": metrics.cost_per_war("salary", "total_war"),
            "aav_per_war": metrics.cost_per_war("aav", "total_war"),
            "war_per_600_pa": metrics.war_per_workload(
                "total_war", "pa", FULL_SEASON_PA
            ),
            "war_per_180_ip": metrics.war_per_workload(
                "total_war", "ip", FULL_SEASON_IP
            ),
        }
    )


def dollars_per_war_qualified(
    valuations: DataFrame, min_pa: float = QUALIFYING_PA, min_ip: float = QUALIFYING_IP
) -> DataFrame:
    """Filter to valuations that meet the playing time threshold, so small samples do not skew cost per WAR."""
    return valuations.filter(metrics.is_qualified(min_pa, min_ip))
