"""Shuffle billions of small entries as packed rows: one row per bucket, with each numeric column stored as binary.

Packing lets Spark shuffle and sort thousands of entries as a single row. The bucket count scales with the number
of entries, so the load per task stays constant as the data grows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from winledger.llm.arrays import lengths_to_offsets
from winledger.session import get_shuffle_partitions

_ENTRIES_PER_BUCKET = 1 << 19
_BUCKETS_PER_TASK = 4
_MIN_ENTRIES_PER_TASK = 1 << 15


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing for one shuffle. Each entry is assigned to bucket ``hash % count``."""

    count: int
    tasks: int

    @staticmethod
    def for_entries(
        spark: SparkSession, num_entries: int, num_passes: int = 1
    ) -> "Buckets":
        """Size the buckets for ``num_entries`` per pass, dividing the shuffle partitions among ``num_passes``."""
        min_buckets = num_entries // _ENTRIES_PER_BUCKET + 1
        num_partitions = get_shuffle_partitions(spark)
        num_partitions = max(
            num_partitions // num_passes,
            min(num_partitions, spark.sparkContext.defaultParallelism),
        )
        num_tasks = max(
            min_buckets // _BUCKETS_PER_TASK,
            min(num_partitions, num_entries // _MIN_ENTRIES_PER_TASK + 1),
        )
        return Buckets(max(num_tasks * _BUCKETS_PER_TASK, min_buckets), num_tasks)

    def parcels(self, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per non-empty ``bucket``, with one binary value per column.

        Masked values are omitted.
        """
        bucket_ids = (hashes % self.count).astype(np.min_scalar_type(self.count))
        sort_order = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)

        def pack_column(values: np.ndarray) -> pa.Array:
            values = values[sort_order]
            offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets])
            if np.ma.isMaskedArray(values):
                values, offsets = (
                    values.compressed(),
                    lengths_to_offsets(~np.ma.getmaskarray(values))[offsets],
                )
            byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
            return pa.Array.from_buffers(
                pa.binary(),
                len(nonempty_buckets),
                [None, byte_offsets, pa.py_buffer(values)],
            )

        return pa.record_batch(
            {
                "bucket": nonempty_buckets,
                **{name: pack_column(values) for name, values in columns.items()},
            }
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.repartition(self.tasks, "bucket").groupBy("bucket")


class ShortCodes:
    """Dictionary encoding of up to ``LIMIT`` frequent 8-byte keys as 2-byte codes."""

    LIMIT = (1 << 16) - 1

    def __init__(self, keys: np.ndarray):
        self._keys = pd.Index(keys)

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ma.MaskedArray]:
        """Return each key's code (zero if not in the dictionary), and the keys with the encoded ones masked out."""
        codes = (self._keys.get_indexer(keys) + 1).astype(np.uint16)
        return codes, np.ma.masked_array(keys, codes > 0)

    def decode(self, codes: np.ndarray, unencoded_keys: np.ndarray) -> np.ndarray:
        keys = np.append(0, self._keys.to_numpy()).take(codes)
        keys[np.flatnonzero(codes == 0)] = unencoded_keys
        return keys


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Decode the binary values of a column into one flat numeric array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
