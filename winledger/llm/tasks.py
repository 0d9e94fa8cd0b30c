"""Utilities for passing texts and models to Python tasks in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from winledger.llm.arrays import batch_slices

Value = TypeVar("Value")

# A task's working arrays are a few dozen times larger than the chunk of text it is processing.
_CHUNK_BYTES = 1 << 20
_MIN_BYTES_PER_TEXT = 256
_KEYS_PER_PARTIAL_COUNT = 3 << 20


class WorkerCachedBroadcast(Generic[Value]):
    """A bounded-size object that is broadcast once to each executor.

    Each Python worker reuses its deserialized copy across tasks, including any state the object has cached.
    """

    def __init__(self, value: Value):
        self._slot = SparkSession.active().sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a compact equality key."""
    return unhex(sha2(to_utf8_bytes(text), 256))


def _text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return batch_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_BYTES_PER_TEXT),
        _CHUNK_BYTES,
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of about 1 MB of text as pairs of (other columns, binary ``text`` values)."""
    for batch in batches:
        for chunk in _text_chunk_slices(batch["text"]):
            yield batch[chunk].drop_columns("text"), batch["text"][chunk].to_pylist()


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[bytes]], Sequence],
    result_type: DataType,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It receives a list of UTF-8 texts and must return one value per text."""
    arrow_type = to_arrow_type(result_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)
            for chunk in _text_chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(evaluate, result_type)(to_utf8_bytes(text))


def count_keys(
    texts_df: DataFrame, extract_keys: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` produces from the ``text`` column.

    Tasks pre-aggregate millions of keys at a time, so a hot key contributes only a few rows to the shuffle.
    """

    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, text_chunk in iter_text_chunks(batches):
            buffer.append(extract_keys(text_chunk))
            if sum(map(len, buffer)) >= _KEYS_PER_PARTIAL_COUNT:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    partial_counts_df = texts_df.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    # Repartition first to skip Spark's map-side aggregation, which would have almost nothing left to combine.
    return (
        partial_counts_df.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def extend_schema(
    df: DataFrame, passthrough_columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a nullable schema from the given columns of ``df``, followed by the fields in a DDL string."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(extra_ddl),
        ]
    ).toNullable()
