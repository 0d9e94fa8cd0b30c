"""Streaming sources backed by tables and folders."""

import logging
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from winledger.operators.frames import empty_dataframe, union_tagged
from winledger.sources import landing
from winledger.sources.files import Location, literal_path
from winledger.sources.snapshots import align_by_name
from winledger.sources.store import Store, Transaction
from winledger.sources.tables import Tables
from winledger.streaming.deltas import append_delta

log = logging.getLogger(__name__)


class TableRewrittenError(RuntimeError):
    """Raised when already processed rows were replaced or deleted. The stream must restart with a new target."""


class Feed(NamedTuple):
    """A streaming source: a ``stream`` plus an optional ``fetch`` for rows that Spark's file source cannot deliver.

    ``fetch`` is called for each micro-batch with the batch's transaction and the job name, and records its offset in
    that transaction. The offset is committed with the batch, so fetched rows are also processed exactly once.
    """

    stream: DataFrame
    fetch: Callable[[Transaction, str], DataFrame] | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Apply a projection or filter to all rows. Doing so before micro-batching enables column pruning."""
        return Feed(
            func(self.stream), self.fetch and (lambda *args: func(self.fetch(*args)))
        )


def union_tagged_feeds(feeds: Mapping[str, Feed], tag_column: str) -> Feed:
    """Union several feeds, tagging each row with its source as ``union_tagged`` does."""
    fetch_fns = {tag: feed.fetch for tag, feed in feeds.items() if feed.fetch}

    def fetch(txn: Transaction, job_name: str) -> DataFrame:
        return union_tagged(
            {tag: fetch_fn(txn, job_name) for tag, fetch_fn in fetch_fns.items()},
            tag_column,
        )

    return Feed(
        union_tagged({tag: feed.stream for tag, feed in feeds.items()}, tag_column),
        fetch if fetch_fns else None,
    )


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that takes up to ``files_per_batch`` files per micro-batch, or all new files by default."""
    # By default Spark ignores files over a week older than the newest one, which could skip a restored download.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _create_trigger_stream(events_df: DataFrame, schema: StructType) -> DataFrame:
    """Create an empty stream with the given schema that triggers a micro-batch when new events arrive."""
    return events_df.select(inline(array().cast(f"array<{schema.simpleString()}>")))


def _create_parquet_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> Feed:
    # Some writers, such as pandas, store all integers as int64. Reading as long handles both int32 and int64 files.
    read_fields = [
        (
            StructField(field.name, LongType())
            if field.dataType == IntegerType()
            else field
        )
        for field in schema
    ]
    return Feed(
        _create_file_stream_reader(spark, files_per_batch)
        .schema(StructType(read_fields))
        .parquet(path)
        .to(schema)
    )


def _create_store_feed(
    store: Store, name: str, schema: StructType, is_log: bool
) -> Feed:
    def get_folders_at_version(version_number: int) -> set[str]:
        version = store.version(version_number)
        return set(version.paths(name) if version.has(name) else ())

    def fetch(txn: Transaction, job_name: str) -> DataFrame:
        offset_key = f"{job_name}_has_read_{name}_up_to"
        latest_version = store.latest_number()
        last_read_version = txn.notes.get(offset_key, 0)
        # A log table can be truncated at any time, so check every version since the last batch.
        version_numbers = (
            range(last_read_version, latest_version + 1)
            if is_log and last_read_version
            else (last_read_version, latest_version)
        )
        new_folders = set()
        for before, after in pairwise(map(get_folders_at_version, version_numbers)):
            if before - after and not is_log:
                raise TableRewrittenError(
                    f"{name} in {store.location} was rewritten; follow it into a new target"
                )
            new_folders |= after - before
        if new_folders:
            txn.notes[offset_key] = latest_version
        return align_by_name(
            store.version(latest_version).read_folders(name, sorted(new_folders)),
            schema,
        ).rows

    return Feed(
        _create_trigger_stream(
            _create_file_stream_reader(store.spark).text(store.version_files), schema
        ),
        fetch,
    )


def create_table_feed(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
    *,
    is_log: bool = False,
) -> Feed:
    """Create a feed of a table's existing and newly appended rows.

    For a table in a store, only committed rows are read. Unless ``is_log`` is set, replacing any of its rows
    fails the stream with ``TableRewrittenError``. For a plain Parquet table, ``<name>.parquet`` is either a
    single file or a folder whose files are read as they arrive, ``files_per_batch`` at a time.
    """
    Location(spark, location).require_folder()
    owner = Tables(spark, location).owner(name)
    if owner.published.has(name):
        return _create_store_feed(
            Store(spark, str(owner.location)), name, schema, is_log
        )
    if not owner.has(name):
        if owner.published.names():
            raise FileNotFoundError(f"There is no table {name} in {location} to follow")
        log.warning("There is no %s.parquet in %s yet", name, owner.location)
    # A streaming source path can refer to a single file only if it is a glob pattern.
    return _create_parquet_feed(
        spark,
        f"{literal_path(owner.location)}/{{{name}.parquet}}",
        schema,
        files_per_batch,
    )


def create_folder_feed(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> Feed:
    """Create a streaming version of ``list_landing_files`` that emits each path once, as it arrives."""
    visible_df = landing.list_visible_files(
        spark, folder, pattern, _create_file_stream_reader(spark, files_per_batch)
    )

    def fetch(txn: Transaction, job_name: str) -> DataFrame:
        ignored_df = landing.overlooked_files(spark, folder, pattern)
        seen_files_table = f"{job_name}_overlooked_files"
        if ignored_df is not None:
            txn.ensure(seen_files_table, ignored_df.schema)
            if not (
                new_files_df := ignored_df.join(
                    txn.read(seen_files_table), "file_path", "left_anti"
                )
            ).isEmpty():
                return landing.with_file_bytes(
                    append_delta(txn, seen_files_table, new_files_df, ["file_path"]),
                    folder,
                )
        return empty_dataframe(spark, visible_df.schema)

    # Files that Spark ignores do not trigger a micro-batch, so use a rate source to poll for them.
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return Feed(
        visible_df.unionByName(_create_trigger_stream(rate_df, visible_df.schema)),
        fetch,
    )
