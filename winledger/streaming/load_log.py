"""Monitor the load log for high hourly failure rates and for failures that no retry has resolved."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from winledger import schemas
from winledger.functions.numbers import null_to_zero
from winledger.quality.load_audit import FAILED, LOAD_LOG_TABLE, STATUS_LOADED
from winledger.sources.scratch import checkpoint
from winledger.sources.store import Transaction
from winledger.streaming.feeds import Feed, create_table_feed
from winledger.streaming.runner import OutputTable, start_streaming_job

HOURLY_LOADS = "hourly_loads"
EPISODES = "load_episodes"
RETRY_GAP = datetime.timedelta(minutes=30)

# Alert when the hourly failure rate exceeds one in this many attempts.
_ATTEMPTS_PER_ALLOWED_FAILURE = 5
_FILE_KEYS = ["table_name", "file_name"]
_MICROSECOND = datetime.timedelta(microseconds=1)
_WEEK_MICROS = datetime.timedelta(weeks=1) // _MICROSECOND


def _build_week_index_sql(column: str) -> str:
    return f"floor(unix_micros({column}) / {_WEEK_MICROS})"


def create_load_log_feed(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> Feed:
    """Create a feed of the load job's log table stored with the raw tables, falling back to ``load_log.parquet``."""
    return create_table_feed(
        spark, location, LOAD_LOG_TABLE, schemas.LOAD_LOG, files_per_batch, is_log=True
    )


def _bucket_attempts_by_hour(load_log: DataFrame) -> DataFrame:
    return load_log.select(
        "table_name",
        F.window("last_load_time", "1 hour")["start"].alias("hour_start"),
        lit(1).alias("attempts"),
        (col("status") == FAILED).cast("long").alias("failures"),
        "rows_loaded",
        "error_count",
    )


def _aggregate_hourly_totals(counts_df: DataFrame) -> DataFrame:
    sums = (
        null_to_zero(F.sum(name)).alias(name)
        for name in ("attempts", "failures", "rows_loaded", "error_count")
    )
    alert = col("failures") * _ATTEMPTS_PER_ALLOWED_FAILURE > col("attempts")
    return (
        counts_df.groupBy("table_name", "hour_start")
        .agg(*sums)
        .withColumn("alert", alert)
    )


def monitor_loads(
    load_log: Feed, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_loads``: attempt, failure and row counts per table and UTC hour, with an ``alert`` flag."""

    def update_hourly_totals(batch_df: DataFrame, txn: Transaction) -> None:
        batch_totals_df = checkpoint(_aggregate_hourly_totals(batch_df))
        weeks = txn.partitions_of(HOURLY_LOADS, batch_totals_df)
        totals_df = _aggregate_hourly_totals(
            txn.read(HOURLY_LOADS, weeks).unionByName(batch_totals_df)
        )
        txn.replace_partitions(HOURLY_LOADS, totals_df, weeks)

    attempts_feed = load_log.transform(_bucket_attempts_by_hour)
    outputs = {
        HOURLY_LOADS: OutputTable(
            _aggregate_hourly_totals(attempts_feed.stream).schema,
            _build_week_index_sql("hour_start"),
            rebalance=True,
        )
    }
    return start_streaming_job(
        attempts_feed,
        target,
        "load_monitor",
        outputs,
        update_hourly_totals,
        trigger_interval,
    )


def _aggregate_episodes(episodes_df: DataFrame, group_column: str) -> DataFrame:
    return (
        episodes_df.groupBy(*_FILE_KEYS, group_column)
        .agg(
            F.min("first_attempt").alias("first_attempt"),
            *(
                F.max(name).alias(name)
                for name in ("last_attempt", "last_failure", "last_success")
            ),
            *(F.sum(name).alias(name) for name in ("attempts", "failures")),
        )
        .drop(group_column)
    )


def aggregate_attempts_by_window(
    load_log: DataFrame, gap: datetime.timedelta = RETRY_GAP
) -> DataFrame:
    """Pre-aggregate each file's attempts into tumbling windows of length ``gap``.

    Attempts in one window always belong to the same episode, so a file needs only one row per window before the shuffle.
    """
    load_time = col("last_load_time")
    is_failed = col("status") == FAILED
    attempts_df = load_log.select(
        *_FILE_KEYS,
        floor(unix_micros(load_time) / (gap // _MICROSECOND)).alias("slot"),
        load_time.alias("first_attempt"),
        load_time.alias("last_attempt"),
        when(is_failed, load_time).alias("last_failure"),
        when(col("status") == STATUS_LOADED, load_time).alias("last_success"),
        lit(1).alias("attempts"),
        is_failed.cast("long").alias("failures"),
    )
    return _aggregate_episodes(attempts_df, "slot")


def merge_episodes(
    intervals_df: DataFrame, gap: datetime.timedelta = RETRY_GAP
) -> DataFrame:
    """Sessionize each file's attempt windows and episodes, merging those that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*_FILE_KEYS).orderBy("first_attempt", "last_attempt")
    max_previous_end = F.max("last_attempt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_attempt") - unix_micros(max_previous_end)
        > gap // _MICROSECOND
    )
    sessionized_df = intervals_df.withColumn("after_pause", exceeds_gap).withColumn(
        "episode", count_if("after_pause").over(window)
    )
    return _aggregate_episodes(sessionized_df, "episode")


def get_incidents(episodes_df: DataFrame) -> DataFrame:
    """Return the episodes with failures, flagged as ``resolved`` if a load succeeded at or after the last failure."""
    is_resolved = coalesce(col("last_success") >= col("last_failure"), lit(False))
    return episodes_df.filter(col("failures") > 0).select(
        *_FILE_KEYS,
        "first_attempt",
        "last_attempt",
        "attempts",
        "failures",
        is_resolved.alias("resolved"),
    )


def track_retries(
    load_log: Feed,
    target: str,
    trigger_interval: str | None = None,
    gap: datetime.timedelta = RETRY_GAP,
) -> StreamingQuery:
    """Maintain the ``load_episodes`` table. A late-arriving attempt may extend an episode or merge two.

    Episodes are partitioned by the week in which they end, so a micro-batch rewrites only the partitions
    from ``gap`` before its earliest attempt onward.
    """

    def update_episodes(batch_df: DataFrame, txn: Transaction) -> None:
        (earliest_micros,) = batch_df.agg(unix_micros(F.min("last_load_time"))).first()
        if earliest_micros is not None:
            first_week = (earliest_micros - gap // _MICROSECOND) // _WEEK_MICROS
            weeks = [
                week for week in txn.partitions(EPISODES) if int(week) >= first_week
            ]
            episodes_df = merge_episodes(
                txn.read(EPISODES, weeks).unionByName(
                    aggregate_attempts_by_window(batch_df, gap)
                ),
                gap,
            )
            txn.replace_partitions(EPISODES, episodes_df, weeks)

    attempts_feed = load_log.transform(
        lambda df: df.select(*_FILE_KEYS, "status", "last_load_time")
    )
    outputs = {
        EPISODES: OutputTable(
            aggregate_attempts_by_window(attempts_feed.stream, gap).schema,
            _build_week_index_sql("last_attempt"),
        )
    }
    return start_streaming_job(
        attempts_feed,
        target,
        "load_retries",
        outputs,
        update_episodes,
        trigger_interval,
    )
