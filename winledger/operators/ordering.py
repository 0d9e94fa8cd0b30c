"""Skew-safe ranks, row numbers and running totals within groups of any size.

A window processes each group in a single task, and one season holds a fifth of all rows. These operators use
a plain window only if no group exceeds ``spark.winledger.rowsPerTask`` rows. Otherwise they range-partition
the rows into slices, apply the window within each slice, and add the totals of preceding slices as offsets.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from winledger.functions.numbers import null_to_zero
from winledger.operators.joins import null_safe_left_join
from winledger.operators.sizing import has_skewed_group, is_small
from winledger.session import get_shuffle_partitions
from winledger.sources.scratch import materialize_scratch_table

_SLICES_PER_SHUFFLE_PARTITION = 4


class SortKey(NamedTuple):
    """A column to sort by. Nulls come last in both directions."""

    column: str
    descending: bool = False

    def sort_order(self) -> Column:
        return (
            desc_nulls_last(self.column)
            if self.descending
            else asc_nulls_last(self.column)
        )


def ascending(column: str) -> SortKey:
    return SortKey(column)


def descending(column: str) -> SortKey:
    return SortKey(column, descending=True)


class CumulativeAggregate(NamedTuple):
    """An aggregate function and a function that combines two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = CumulativeAggregate(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
MINIMUM = CumulativeAggregate(F.min, least)


def sort_orders(sort_keys: Sequence[SortKey]) -> list[Column]:
    return [key.sort_order() for key in sort_keys]


def _materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame, since it will be read more than once. Return a small one unchanged."""
    return df if is_small(df) else materialize_scratch_table(df, "to-order")


def _range_partition(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and add the partition ID as ``_slice``. Bounds are sampled, so materialize before reuse."""
    num_slices = _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_slices, *sort_cols).withColumn(
        "_slice", spark_partition_id()
    )


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    output_col: str,
    value: Column,
    cumulative_agg: CumulativeAggregate = SUM,
) -> DataFrame:
    """Add the sum or minimum of ``value`` over the group's preceding rows; null for a group's first row.

    ``sort_keys`` should be unique within a group, because tied rows end up in the same slice.
    """

    def aggregate_preceding(
        measure: Column, partition_by: Sequence[str], order_by: Sequence[SortKey]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_orders(order_by))
        return cumulative_agg.aggregate(measure).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    df = _materialize_if_large(df)
    if not has_skewed_group(df, group_cols):
        return df.withColumn(
            output_col, aggregate_preceding(value, group_cols, sort_keys)
        )

    sliced_df = materialize_scratch_table(
        _range_partition(df, *group_cols, *sort_orders(sort_keys)), "slices"
    )
    slice_cols = ["_slice", *group_cols]
    # Only a group that continues from an earlier slice needs an offset, so there is at most one row per slice.
    offsets_df = (
        sliced_df.groupBy(*slice_cols)
        .agg(cumulative_agg.aggregate(value).alias("_total"))
        .withColumn(
            "_carried",
            aggregate_preceding(col("_total"), group_cols, [ascending("_slice")]),
        )
        .filter(col("_carried").isNotNull())
    )
    partial_df = sliced_df.withColumn(
        output_col, aggregate_preceding(value, slice_cols, sort_keys)
    )
    joined_df = null_safe_left_join(
        partial_df, broadcast(offsets_df.drop("_total")), slice_cols
    )
    total = cumulative_agg.combine(col("_carried"), col(output_col))
    return joined_df.withColumn(output_col, total).drop("_slice", "_carried")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    counted_df = with_preceding_aggregate(df, group_cols, sort_keys, output_col, lit(1))
    return counted_df.withColumn(output_col, null_to_zero(output_col) + 1)


def _with_sliced_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    output_col: str,
) -> DataFrame:
    """Rank within slices, then offset by the row count of preceding slices. Ties may span any number of slices."""
    slice_cols = ["_slice", *group_cols]
    # Use the input partition ID as the last sort key to spread a large set of tied rows across tasks.
    sliced_df = _range_partition(
        df.withColumn("_origin", spark_partition_id()),
        *group_cols,
        *sort_orders(sort_keys),
        "_origin"
    )
    local_rank = F.rank().over(
        Window.partitionBy(*slice_cols).orderBy(*sort_orders(sort_keys))
    )
    ranked_df = materialize_scratch_table(
        sliced_df.withColumn(output_col, local_rank).drop("_origin"), "slices"
    )

    sort_value = struct(*(key.column for key in sort_keys))
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    bounds_df = ranked_df.groupBy(*slice_cols).agg(
        count("*").alias("_size"),
        min_by(sort_value, output_col).alias("_first"),
        max_by(sort_value, output_col).alias("_last"),
        F.max(output_col).alias("_last_rank"),
    )
    row_offset = col("_ahead")
    continues_tie = col("_continues_tie")
    bounds_df = bounds_df.withColumns(
        {
            "_ahead": F.sum("_size").over(window) - col("_size"),
            "_continues_tie": lag("_last").over(window).eqNullSafe(col("_first")),
        }
    )
    new_last_value_rank = when(
        ~continues_tie | (col("_last_rank") > 1), row_offset + col("_last_rank")
    )
    continued_tie_rank = F.max(new_last_value_rank).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_rank = (
        when(continues_tie, continued_tie_rank)
        .otherwise(row_offset + 1)
        .alias("_first_rank")
    )
    # Only a group that continues from an earlier slice needs an offset, so there is at most one row per slice.
    offsets_df = bounds_df.select(*slice_cols, row_offset, first_rank).filter(
        row_offset > 0
    )

    rank = coalesce(
        when(col(output_col) == 1, col("_first_rank")),
        null_to_zero(row_offset) + col(output_col),
    )
    return null_safe_left_join(ranked_df, broadcast(offsets_df), slice_cols).select(
        *df.columns, rank.alias(output_col)
    )


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_specs: Mapping[str, Sequence[SortKey]],
) -> DataFrame:
    """Add one rank column per entry of ``rank_specs``. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    df = _materialize_if_large(df)
    if not has_skewed_group(df, group_cols):
        window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                name: F.rank().over(window.orderBy(*sort_orders(keys))).cast("long")
                for name, keys in rank_specs.items()
            }
        )
    for output_col, sort_keys in rank_specs.items():
        df = _with_sliced_rank(df, group_cols, sort_keys, output_col)
    return df


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For a small ``k``, Spark applies the limit within each task before the shuffle. That optimization does not
    apply to a large ``k``, which uses ``with_row_number`` instead.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*sort_orders(sort_keys))
        return df.withColumn(output_col, row_number().over(window)).filter(
            col(output_col) <= k
        )
    top_df = with_row_number(df, group_cols, sort_keys, output_col).filter(
        col(output_col) <= k
    )
    return top_df.withColumn(output_col, col(output_col).cast("int"))
