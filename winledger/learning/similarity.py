"""Player similarity: nearest-neighbour search for batters and clustering for pitchers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, stddev_pop

from winledger.domain import QUALIFYING_IP, QUALIFYING_PA
from winledger.functions.numbers import null_to_zero
from winledger.operators.clustering import k_means
from winledger.operators.frames import filter_not_null
from winledger.operators.neighbours import nearest_neighbours
from winledger.sources.store import Store

ARCHETYPES_TABLE = "pitcher_archetypes"

BATTER_FEATURES = ("pa", "age", "bb_pct", "k_pct", "iso", "babip", "def_runs", "war")
PITCH_MIX_FEATURES = (
    "fb_pct_pitch",
    "sl_pct",
    "ct_pct",
    "cb_pct",
    "ch_pct",
    "sf_pct",
    "kn_pct",
)

# Averaging equal values leaves floating-point noise, so a feature whose relative standard deviation is below
# this threshold is treated as constant.
_EPSILON = 1e-12


def build_batter_vectors(batting: DataFrame) -> DataFrame:
    """Build a feature vector for each qualified batter-season, standardized to z-scores within the season."""
    features_df = (
        filter_not_null(batting, *BATTER_FEATURES)
        .filter(col("pa") >= QUALIFYING_PA)
        .groupBy("idfg", "season")
        .agg(*(avg(name).alias(name) for name in BATTER_FEATURES))
    )
    season_stats = features_df.groupBy("season").agg(
        count("*").alias("group_size"),
        *(avg(name).alias(f"mean_{name}") for name in BATTER_FEATURES),
        *(stddev_pop(name).alias(f"spread_{name}") for name in BATTER_FEATURES),
    )
    z_scores = ", ".join(
        f"if(spread_{name} > {_EPSILON} * abs(mean_{name}), ({name} - mean_{name}) / spread_{name}, 0d)"
        for name in BATTER_FEATURES
    )
    # The season stats have one row per year, so they are safe to broadcast.
    return features_df.join(broadcast(season_stats), "season").selectExpr(
        "season as group", "group_size", "idfg as id", f"array({z_scores}) as vector"
    )


def comparable_batters(batting: DataFrame, k: int = 5) -> DataFrame:
    """Find ``k`` statistically similar batters in the same season for each qualified batter."""
    return nearest_neighbours(build_batter_vectors(batting), k).selectExpr(
        "id as idfg",
        "group as season",
        "position",
        "neighbour as comparable_idfg",
        "distance",
    )


def pitcher_archetypes(
    pitching: DataFrame, model_store: Store, k: int = 6
) -> DataFrame:
    """Cluster qualified pitcher-seasons by pitch mix, and save each cluster's centroid and size."""
    keys = ["idfg", "season"]
    pitch_mixes = (
        filter_not_null(pitching, "fb_pct_pitch")
        .filter(col("ip") >= QUALIFYING_IP)
        .groupBy(*keys)
        .agg(*(avg(null_to_zero(name)).alias(name) for name in PITCH_MIX_FEATURES))
    )
    assignments, clusters = k_means(pitch_mixes, PITCH_MIX_FEATURES, k)
    model_store.replace(
        ARCHETYPES_TABLE, clusters.withColumnRenamed("cluster", "archetype").coalesce(1)
    )
    return assignments.selectExpr(*keys, "cluster as archetype", "distance")
