"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``. Only a local session may leave that unset, in which case
it uses a temporary directory that lasts for the lifetime of the process.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from winledger.sources.files import Location, literal_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# The current scope is stored as a Spark local property so that child threads inherit it.
_SCRATCH_SCOPE_KEY = "winledger.scratchScope"


@functools.cache
def _create_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="winledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root directory, and set it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        scratch_root = Path(_create_temp_dir().name).as_uri()
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_SCOPE_KEY
    ) or shared_folder(spark).rstrip("/")
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the scratch directories of a ``with`` block under one new directory, and delete it on exit.

    DataFrames created inside the block cannot be used after it exits.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    scope_dir = Location(spark, create_scratch_dir(spark, "scope"))
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, str(scope_dir))
    try:
        with scope_dir.as_temporary_folder():
            yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark removes the shuffle files of finished jobs now."""
    # The most recent query may still be referenced, so run one without large shuffles first.
    spark.range(1).count()
    spark.sparkContext._jvm.System.gc()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to compute it once and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table.

    Unlike a checkpoint, this allows column pruning downstream and gives the planner accurate size statistics.
    """
    return _stored(rows, create_scratch_dir(rows.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build`` as a scratch table and delete any intermediate scratch tables it created."""
    path = create_scratch_dir(spark, purpose)
    with scratch_scope(spark):
        return _stored(build(), path)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
