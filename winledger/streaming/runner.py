"""Exactly-once writes of streaming micro-batches to a table store."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from winledger.operators.frames import union_all
from winledger.sources.scratch import scratch_scope
from winledger.sources.store import Store, Transaction
from winledger.streaming.feeds import Feed

NUM_BUCKETS_KEY = "spark.winledger.buckets"
_CORES_PER_BUCKET = 8


class OutputTable(NamedTuple):
    """Schema and layout of a streaming job's output table. See ``Transaction.create`` for the layout options."""

    schema: StructType
    partition_by: str | None = None
    rebalance: bool = False


def create_bucketed_output(
    spark: SparkSession, schema: StructType, bucket_key: str
) -> OutputTable:
    """Define a table partitioned by season and a hash of ``bucket_key``, so updating a few keys rewrites little data.

    The bucket count scales with the cluster size unless ``spark.winledger.buckets`` is set. An existing
    table keeps the bucket count it was created with.
    """
    num_buckets = int(
        spark.conf.get(
            NUM_BUCKETS_KEY,
            str(spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET),
        )
    )
    if num_buckets <= 1:
        return OutputTable(schema, "season")
    return OutputTable(
        schema,
        f"concat(season, '-', pmod(xxhash64({bucket_key}), {num_buckets}))",
        rebalance=True,
    )


def start_streaming_job(
    feed: Feed,
    target: str,
    job_name: str,
    outputs: Mapping[str, OutputTable],
    apply_batch: Callable[[DataFrame, Transaction], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Create any missing ``outputs`` in the store at ``target`` and start processing the feed.

    The stream stops after reading all available input, unless ``trigger_interval`` is set (e.g. '5 minutes').
    Each batch's writes are committed atomically with its batch ID, so a batch that Spark replays after a
    restart is skipped. The checkpoint is kept inside the store because the two must stay in sync.
    """
    store = Store(feed.stream.sparkSession, target)
    last_batch_key = f"last_batch_of_{job_name}"
    with store.update() as update:
        for name, output in outputs.items():
            update.ensure(
                name, output.schema, output.partition_by, rebalance=output.rebalance
            )

    def apply_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession), store.update() as update:
            if batch_id > update.notes.get(last_batch_key, -1):
                input_df = (
                    union_all([batch, feed.fetch(update, job_name)])
                    if feed.fetch
                    else batch
                )
                if not (feed.fetch and input_df.isEmpty()):
                    apply_batch(input_df, update)
                    update.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = feed.stream.writeStream.foreachBatch(apply_batch_idempotently).trigger(
        **trigger
    )
    return writer.start(checkpointLocation=f"{store.location}/_checkpoints/{job_name}")
