"""Approximate nearest neighbour search within groups, without an all-pairs comparison.

The points of a group are sorted along several space-filling curves, each with its own random rotation
(based on Zhang, Li and Jestes, 2012). Each curve is split into fixed-size blocks, which are searched
exactly; nearby points separated on one curve usually share a block on another. Blocks are assigned by row
number, so even a large number of identical points cannot produce an oversized block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log10,
    posexplode,
    sequence,
    sort_array,
    when,
)

from winledger.operators.ordering import ascending, with_row_number
from winledger.session import get_shuffle_partitions

_BLOCK_SIZE = 1024
_KEY_BITS = 62
# Batch size chosen so that the batch-to-block distance matrix fits in a core's cache.
_ROWS_IN_CACHE = 64


def _z_order_keys(points: np.ndarray, curve_id: int) -> np.ndarray:
    """Compute sort keys for standardised points on a rotated, Gray-coded Z-order curve."""
    dimensions = points.shape[1]
    rng = np.random.default_rng(curve_id)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    rotated = points @ rotation + rng.uniform(-0.5, 0.5, dimensions)
    bits_per_dim = min(_KEY_BITS // dimensions, 20)
    grid_coords = ((np.tanh(0.75 * rotated) + 1) / 2 * (2**bits_per_dim - 1)).astype(
        np.int64
    )
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits_per_dim)):
        for axis_coords in grid_coords.T:
            keys = (keys << 1) | (((axis_coords >> bit) ^ keys) & 1)
    return keys


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _multi_curve_keys(vectors: pa.Array, curves: pa.Array) -> pa.Array:
    points = _to_matrix(vectors)
    curves = curves.to_numpy()
    keys = np.zeros(len(vectors), np.int64)
    for curve_id in np.unique(curves):
        keys[curves == curve_id] = _z_order_keys(points[curves == curve_id], curve_id)
    return pa.array(keys)


def _knn_indices(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest neighbours, excluding the point itself."""
    centred = points - points.mean(axis=0)
    scaled_transpose = -2 * centred.T
    squared_norms = (centred**2).sum(axis=1)
    neighbour_indices = np.empty((len(points), k), int)
    for start in range(0, len(points), _ROWS_IN_CACHE):
        # Squared distances, omitting a per-row constant that does not affect the ranking.
        distance_scores = centred[start : start + _ROWS_IN_CACHE] @ scaled_transpose
        distance_scores += squared_norms
        row_indices = np.arange(len(distance_scores))
        excluded = start + row_indices
        for rank in range(k):
            distance_scores[row_indices, excluded] = np.inf
            neighbour_indices[start + row_indices, rank] = excluded = (
                distance_scores.argmin(axis=1)
            )
    return neighbour_indices


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Return each point's nearest ``neighbours`` within the block and their ``distances``."""
    points = _to_matrix(block["vector"].combine_chunks())
    ids = block["id"].to_numpy()
    neighbour_indices = _knn_indices(points, min(k, len(points) - 1))
    distances = np.sqrt(
        ((points[:, None] - points[neighbour_indices]) ** 2).sum(axis=2)
    )
    result_cols = {
        "neighbours": _to_list_array(ids[neighbour_indices]),
        "distances": _to_list_array(distances),
    }
    return pa.table({"group": block["group"], "id": block["id"], **result_cols})


def nearest_neighbours(
    points_df: DataFrame, k: int, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each point within its group.

    ``points_df`` has ``group``, ``group_size``, ``id`` and a standardised, low-dimensional ``vector``. The
    result has ``group``, ``id``, ``position``, ``neighbour`` and the exact Euclidean ``distance``. A group
    smaller than two blocks forms a single block and is searched exactly. The number of curves grows
    logarithmically with group size, with no upper bound, to maintain recall.
    """
    block_size = max(block_size, 4 * k)
    num_blocks = greatest(floor(col("group_size") / block_size), lit(1))
    num_curves = when(num_blocks == 1, 1).otherwise(
        F.round(3 + 1.5 * log10(num_blocks))
    )
    keyed_df = points_df.withColumn(
        "curve", explode(sequence(lit(1), num_curves.cast("int")))
    ).withColumn("key", arrow_udf(_multi_curve_keys, "long")("vector", "curve"))
    numbered_df = with_row_number(
        keyed_df, ["group", "curve"], [ascending("key"), ascending("id")], "place"
    )
    block_id = floor((col("place") - 1) / col("group_size") * num_blocks)
    schema = points_df.selectExpr(
        "group", "id", "array(id) as neighbours", "array(0d) as distances"
    ).schema.toNullable()
    candidates_df = (
        numbered_df.select("group", "curve", block_id.alias("block"), "id", "vector")
        .repartition(
            get_shuffle_partitions(points_df.sparkSession), "group", "curve", "block"
        )
        .groupBy("group", "curve", "block")
        .applyInArrow(lambda block: _search_block(block, k), schema)
    )
    # Each point has one row of k candidates per curve, so the collected list stays small.
    all_candidates = flatten(collect_list(arrays_zip("distances", "neighbours")))
    return (
        candidates_df.repartition("group", "id")
        .groupBy("group", "id")
        .agg(F.slice(array_distinct(sort_array(all_candidates)), 1, k).alias("nearest"))
        .select("group", "id", posexplode("nearest"))
        .selectExpr(
            "group",
            "id",
            "pos + 1 as position",
            "col.neighbours as neighbour",
            "col.distances as distance",
        )
    )
