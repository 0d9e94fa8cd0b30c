"""Cheap estimates of DataFrame size and group skew, used to choose an execution plan.

The estimates only select between equivalent plans and never affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from winledger.session import get_rows_per_task

# Approximate size of a payroll row in a compressed Parquet file.
_STORED_BYTES_PER_ROW = 32
# Below this size per core, a file has too few row groups to keep all cores busy.
_MIN_BYTES_PER_CORE = 16 << 20
_SAMPLED_ROWS_PER_TASK_LOAD = 50
# A key and its count are several times smaller than a full row.
_KEYS_PER_ROW_OF_LOAD = 4


def largest_input_bytes(rows: DataFrame) -> int:
    """Return the size of the DataFrame's largest input table, based on file sizes and without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether each input table fits in a single task, in which case no group needs splitting."""
    return (
        largest_input_bytes(rows)
        <= get_rows_per_task(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


def repartition_small_scan(
    rows: DataFrame, *keys: str, bytes_per_core: int = _MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a scan that is too small to use all cores. Call this before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if largest_input_bytes(rows) < num_cores * bytes_per_core
        else rows
    )


def _estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_TASK_LOAD / get_rows_per_task(rows.sparkSession)
    )
    sample_df = rows.select(*keys).sample(fraction, seed=0)
    return sample_df.groupBy(*keys).agg((count("*") / fraction).alias("row_count"))


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with a ``row_count`` estimated from a small sample."""
    return _estimate_group_sizes(rows, keys).filter(
        col("row_count") > get_rows_per_task(rows.sparkSession)
    )


def has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a window partitioned by ``keys`` would put too many rows in one task."""
    return not is_small(rows) and not find_skewed_groups(rows, keys).isEmpty()


def count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` per key, even when key cardinality is close to the number of rows.

    Keys are small in a shuffle but large in a hash table, so Spark would assign millions of them to one task.
    Instead, the partition count scales with the row count, and skewed keys are salted and counted in two stages.
    """
    spark = rows.sparkSession
    count_expr = count("*").alias("row_count")
    if is_small(rows):
        return rows.groupBy(*keys).agg(count_expr)
    rows_per_task = get_rows_per_task(spark)
    total_rows, max_group_size = (
        _estimate_group_sizes(rows, keys)
        .agg(F.sum("row_count"), F.max("row_count"))
        .first()
    )
    num_partitions = max(
        int(total_rows or 0) // (rows_per_task * _KEYS_PER_ROW_OF_LOAD) + 1,
        spark.sparkContext.defaultParallelism,
    )
    if (max_group_size or 0) <= rows_per_task:
        return (
            rows.select(*keys)
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(count_expr)
        )
    salted_df = rows.select(*keys, spark_partition_id().alias("_salt"))
    partial_df = (
        salted_df.repartition(num_partitions, *salted_df.columns)
        .groupBy(*salted_df.columns)
        .agg(count_expr)
    )
    return (
        partial_df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
    )
