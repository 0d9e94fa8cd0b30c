"""Skew-resistant equi-joins for data in which one key holds a large share of the rows.

Spark's built-in skew handling does not cover the cases that occur here: it never splits the right side of a left
join, nor a join that shares its shuffle with an aggregation. These joins salt hot keys instead. Each side of a hot
key is split into salt buckets, and every combination of buckets is joined in its own task (the Shares algorithm
of Afrati and Ullman, 2010). Without hot keys they are plain joins.
"""

import functools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from winledger.operators.frames import filter_not_null, union_all
from winledger.operators.sizing import find_skewed_groups, is_small
from winledger.session import get_rows_per_task, get_shuffle_partitions
from winledger.sources.scratch import checkpoint

# Salt buckets are hash-partitioned across tasks, so smaller buckets balance better.
_PARTS_PER_TASK = 16

# A Bloom filter has at most 2 ** 21 64-bit words. The hash fields at these shifts select the bits to set in a word.
_MOST_ADDRESS_BITS = 21
_BLOOM_HASH_SHIFTS = (0, 6, 12, 18, 24)


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join with null-safe equality, so null keys match each other."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key``, a 64-bit hash, may occur in the materialized ``lookup_df``, without shuffling them.

    Only a Bloom filter of bounded size is broadcast. A larger lookup table just raises the false positive rate.
    """
    address_bits = min(max(lookup_df.count().bit_length() - 1, 1), _MOST_ADDRESS_BITS)
    address = shiftrightunsigned(key, 64 - address_bits)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    bloom_filter = lookup_df.groupBy(address.alias("_address")).agg(
        bit_or(bit_mask).alias("_word")
    )
    may_match = (address == col("_address")) & (
        col("_word").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(bloom_filter), may_match, "left_semi")


def _parts(counts: Sequence[float], target_combinations: float) -> list[int]:
    """Return a key's salt bucket count per side to reach ``target_combinations``, splitting the largest first."""
    num_buckets = [1] * len(counts)
    while math.prod(num_buckets) < target_combinations:
        side = max(
            range(len(counts)), key=lambda side: counts[side] / num_buckets[side]
        )
        if num_buckets[side] >= counts[side]:
            break
        num_buckets[side] += 1
    return num_buckets


def _find_skewed_keys(key_counts: DataFrame) -> pa.Table | None:
    """Given each key's row ``counts`` per side, return the hot keys with their bucket counts per side as ``_parts``.

    A key's load is its number of output rows. It is hot if that exceeds the per-task limit and is at least one
    bucket's share of all such load. So there are no more hot keys than buckets, a few per shuffle partition.
    """
    rows_per_task = get_rows_per_task(key_counts.sparkSession)
    total_buckets = get_shuffle_partitions(key_counts.sparkSession) * _PARTS_PER_TASK
    load = aggregate(
        "counts", lit(1.0), lambda product, count: product * greatest(count, lit(1))
    )
    oversized_keys = checkpoint(
        key_counts.withColumn("load", load).filter(col("load") > rows_per_task)
    )
    (total_load,) = oversized_keys.agg(F.sum("load")).first()
    if total_load is None:
        return None
    hot_keys = oversized_keys.filter(
        col("load") * total_buckets >= total_load
    ).toArrow()
    bucket_load = max(rows_per_task / 4, total_load / total_buckets)
    bucket_counts = [
        _parts(key["counts"], key["load"] / bucket_load)
        for key in hot_keys.select(["counts", "load"]).to_pylist()
    ]
    return hot_keys.drop_columns(["counts", "load"]).append_column(
        "_parts", pa.array(bucket_counts, pa.list_(pa.int32()))
    )


class Salting:
    """A plan for salting a join's hot keys, built from each key's row ``counts`` per side, left side first."""

    def __init__(self, keys: Sequence[str], key_counts: DataFrame | None = None):
        self.keys = list(keys)
        self.hot_keys: DataFrame | None = None
        self.cut_sides: list[int] = []
        if key_counts is not None and (skewed_keys := _find_skewed_keys(key_counts)):
            self.hot_keys = key_counts.sparkSession.createDataFrame(skewed_keys)
            buckets_by_side = zip(*skewed_keys["_parts"].to_pylist())
            self.cut_sides = [
                side
                for side, bucket_counts in enumerate(buckets_by_side)
                if max(bucket_counts) > 1
            ]

    @classmethod
    def of_one_side(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Plan salting for a join whose other side has few rows per key. Hot keys are detected from a small sample."""
        if is_small(df):
            return cls(keys)
        return cls(
            keys,
            find_skewed_groups(df, keys).select(
                *keys, array("row_count").alias("counts")
            ),
        )

    @classmethod
    def of_all_sides(
        cls, left: DataFrame | None, right_dfs: Sequence[DataFrame], keys: Sequence[str]
    ) -> "Salting":
        """Plan salting for a many-to-many left join. Pass None for ``left`` if it has one row per key.

        A few hundred duplicates per side can overload a task, and sampling misses those, so keys are counted exactly.
        """
        dfs_by_side = {
            side: filter_not_null(df, *keys) for side, df in enumerate(right_dfs, 1)
        }
        dfs_by_side |= {} if left is None else {0: left}
        if all(map(is_small, dfs_by_side.values())):
            return cls(keys)
        tagged = union_all(
            df.select(*keys, lit(side).alias("_side"))
            for side, df in dfs_by_side.items()
        )
        counts = array(
            *(count_if(col("_side") == side) for side in range(len(right_dfs) + 1))
        )
        return cls(keys, tagged.groupBy(*keys).agg(counts.alias("counts")))

    @property
    def salts(self) -> list[str]:
        return [f"_salt_{side}" for side in self.cut_sides]

    @property
    def join_keys(self) -> list[str]:
        return self.keys + self.salts

    def spread(
        self, df: DataFrame, side: int | None = None, *, multiplies: bool = False
    ) -> DataFrame:
        """Add salt columns, assigning each row to one bucket of its ``side`` and replicating it to all of the others'.

        The bucket is derived from the row's input partition, so even duplicate rows are distributed. If the join
        ``multiplies`` rows, one partition can overload a task, so its hot rows are sorted and assigned round-robin,
        and ``_parts`` is kept. Either way the assignment is deterministic across task retries.
        """
        if not self.cut_sides:
            return df
        row_hash = xxhash64(to_json(struct(*df.columns)))
        salt_index = spark_partition_id()
        df = null_safe_left_join(df, broadcast(self.hot_keys), self.keys)
        if multiplies and side in self.cut_sides:
            df = df.sortWithinPartitions(
                when(col("_parts")[side] > 1, struct(*self.keys, row_hash))
            )
            salt_index += monotonically_increasing_id() % 2**32
        df = df.withColumn("_turn", salt_index)
        for salted_side, salt_col in zip(self.cut_sides, self.salts):
            num_buckets = coalesce(col("_parts")[salted_side], lit(1))
            assigned_bucket = (col("_turn") % num_buckets).cast("int")
            all_buckets = explode(sequence(lit(0), num_buckets - 1))
            df = df.withColumn(
                salt_col, assigned_bucket if salted_side == side else all_buckets
            )
        if not multiplies:
            return df.drop("_turn", "_parts")
        # Repartition explicitly, or AQE would coalesce the partitions again based on their small input size.
        return df.drop("_turn").repartition(
            get_shuffle_partitions(df.sparkSession), *self.join_keys
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table of any size that has one row per key, such as the input's own group totals."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    salting = Salting.of_one_side(df, keys)
    return (
        salting.spread(df, side=0)
        .join(salting.spread(lookup_df), salting.join_keys, how)
        .drop(*salting.salts)
    )


def left_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    *,
    left_is_unique: bool = False,
) -> DataFrame:
    """Left-join large tables on the same keys, which may be duplicated on any side. Each table is shuffled once.

    No table is broadcast: Spark underestimates the size of a few columns from a wide, sparse table so badly that
    it would otherwise collect millions of rows on the driver. Set ``left_is_unique`` if the left side has one row
    per key, such as an aggregate by these keys, to avoid recomputing it for hot key detection.
    """
    salting = Salting.of_all_sides(None if left_is_unique else left, right_dfs, keys)

    def join_side(joined: DataFrame, side: int) -> DataFrame:
        right = (
            salting.spread(right_dfs[side - 1], side, multiplies=True)
            .drop("_parts")
            .hint("merge")
        )
        if side not in salting.cut_sides:
            return joined.join(right, salting.join_keys, "left")
        # A key that is salted on the right always has a match, so drop replicas that joined to an empty bucket.
        joined = joined.join(
            right.withColumn("_matched", lit(True)), salting.join_keys, "left"
        )
        return joined.filter(
            col("_matched") | (coalesce(col("_parts")[side], lit(1)) == 1)
        ).drop("_matched")

    joined = functools.reduce(
        join_side,
        range(1, len(right_dfs) + 1),
        salting.spread(left, side=0, multiplies=True),
    )
    return joined.drop("_parts", *salting.salts) if salting.cut_sides else joined
