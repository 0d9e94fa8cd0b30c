"""List the files in a landing directory as a DataFrame.

Spark's reader skips empty files, as well as files and subdirectories whose names start with '_' or '.'. To
avoid silently dropping downloads, those files are listed separately. Spark cannot open them, so executors
read them through Arrow's file systems.
"""

import fnmatch
import itertools
import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, substr, timestamp_millis, when
from pyspark.sql.streaming import DataStreamReader

from winledger.operators.frames import literal_dataframe, union_all
from winledger.sources.files import Location, literal_path
from winledger.sources.scratch import materialize_scratch_table

_LISTING_SCHEMA = "file_path string, size_bytes long, millis long"
_FILES_PER_LISTING = 100_000
# Path components that Spark treats as hidden. Partition directories such as '_a=1' are exempt.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:\A|/)(?:\.|_[^/=]*(?:/|\Z))")
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_visible_files(
    spark: SparkSession,
    directory: str,
    pattern: str = "*",
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Return the subset of ``list_landing_files`` visible to Spark's reader, as a stream if ``reader`` is given."""
    location = Location(spark, directory)
    location.require_folder()
    files_df = (reader or spark.read).load(
        literal_path(location),
        format="binaryFile",
        schema="path string, modificationTime timestamp, length long, content binary",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    return files_df.filter("length > 0").select(
        substr("path", lit(len(str(location).rstrip("/")) + 2)).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )


def overlooked_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame | None:
    """List the empty and hidden files that Spark's reader skips, without content. Return None if there are none."""

    def is_skipped_by_spark(path: str, size: int) -> bool:
        return fnmatch.fnmatchcase(path.rpartition("/")[2], pattern) and bool(
            size == 0 or _HIDDEN_PATH_PATTERN.search(path)
        )

    skipped_files = Location(spark, directory).files_where(is_skipped_by_spark)
    listing_dfs = []
    while batch := list(itertools.islice(skipped_files, _FILES_PER_LISTING)):
        listing_dfs.append(
            materialize_scratch_table(
                literal_dataframe(spark, batch, _LISTING_SCHEMA), "overlooked-files"
            )
        )
    if not listing_dfs:
        return None
    return union_all(listing_dfs).select(
        "file_path", timestamp_millis("millis").alias("modified_at"), "size_bytes"
    )


def with_file_bytes(files_df: DataFrame, directory: str) -> DataFrame:
    """Add a ``file_bytes`` column to a file listing. Executors read the files only if the column is used."""
    scheme, _, root = str(Location(files_df.sparkSession, directory)).partition(":")

    def read_file(path: str | None) -> bytes:
        if path is None:
            return b""
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(f'{root}/{path}', safe='/:@')}"
        file_system, fs_path = pyarrow.fs.FileSystem.from_uri(uri)
        with file_system.open_input_stream(fs_path, compression=None) as stream:
            return stream.read()

    def read_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    non_empty_file_path = when(col("size_bytes") > 0, col("file_path"))
    return files_df.withColumn(
        "file_bytes", arrow_udf(read_files, "binary")(non_empty_file_path)
    )


def list_landing_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list all files in a directory whose names match a glob pattern.

    Columns: ``file_path`` (relative to the directory), ``modified_at``, ``size_bytes`` and ``file_bytes``.
    Files are only opened if ``file_bytes`` is used.
    """
    visible_df = list_visible_files(spark, directory, pattern)
    skipped_df = overlooked_files(spark, directory, pattern)
    return (
        visible_df
        if skipped_df is None
        else visible_df.unionByName(with_file_bytes(skipped_df, directory))
    )
