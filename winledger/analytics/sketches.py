"""Approximate aggregates built on mergeable sketches, avoiding the full sort that exact results would need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from winledger.operators.frames import filter_not_null
from winledger.warehouse.teams import TEAM_SEASON_KEYS, join_team_dimension

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Bounds the rank error at 1/2000 of the group size.
_QUANTILE_ACCURACY = 2_000
# Log2 of the HyperLogLog register count; 14 gives a standard error of 0.8%.
_HLL_PRECISION = 14


def compute_cost_quantiles(
    valuations_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of salary and dollars per WAR by season and contract status."""
    group_cols = ["season", "contract_status"]
    unpivoted_df = valuations_df.unpivot(
        group_cols, ["salary", "dollars_per_war"], "measure", "value"
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        filter_not_null(unpivoted_df, "value")
        .groupBy(*group_cols, "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select(*group_cols, "measure", "percentile", "value_count", "estimate")
    )


def estimate_distinct_players(
    payroll_df: DataFrame, dim_teams_df: DataFrame
) -> DataFrame:
    """Estimate the number of distinct players on payroll per team, league and season, and overall.

    Builds one HyperLogLog sketch per team-season, then unions the sketches for each aggregation level.
    """
    sketches_df = (
        filter_not_null(payroll_df, "player_id")
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            count("*").alias("listed"),
            hll_sketch_agg("player_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    keys_by_level = {
        "team": F.col("team"),
        "league": coalesce("league", lit("unknown")),
        "season": F.col("season").cast("string"),
        "all": lit("all"),
    }
    level_map = create_map(
        *(
            col
            for level, group_key in keys_by_level.items()
            for col in (lit(level), group_key)
        )
    )
    return (
        join_team_dimension(sketches_df, dim_teams_df)
        .select(explode(level_map).alias("level", "group_name"), "listed", "sketch")
        .groupBy("level", "group_name")
        .agg(
            F.sum("listed").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
    )
