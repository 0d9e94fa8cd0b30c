"""Versioned Parquet tables with atomic commits, so readers never see a job's partial output.

Overwriting a folder in place destroys the old table before the new one is complete. Instead, every write goes
to a new folder, and a small numbered JSON manifest, written last, lists the current folders::

    marts/team_war_value/_write=<id>/_partition=2024/part-00000.parquet
    marts/_versions/00000007.json

Nothing is ever deleted; ``Store.superseded_folders`` lists what a retention job may remove. Only one
application should write to a store at a time, though its threads may update different tables concurrently.
"""

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    input_file_name,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StringType, StructField, StructType

from winledger.operators.frames import empty_dataframe
from winledger.operators.joins import lookup_join
from winledger.sources.files import Location, literal_path

# Spark's metadata key for a column description.
COMMENT = "comment"

_WRITE_COLUMN = "_write"
_PARTITION_COLUMN = "_partition"
# Spark's folder name for null partition values. Also used as the partition key of unpartitioned tables.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_description_key(name: str) -> str:
    """Return the ``notes`` key for the description of a table's grain."""
    return f"description_of_{name}"


class StoreVersion:
    """A snapshot of a store's tables and metadata (``notes``), isolated from later writes."""

    def __init__(self, spark: SparkSession, location: Location, contents: dict):
        self.spark = spark
        self._location = location
        self.contents = contents
        self._tables: dict[str, dict] = contents["tables"]
        self.notes: dict = contents["notes"]

    def names(self) -> list[str]:
        return list(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self._location}")
        return self._tables[name]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def paths(self, name: str, partitions: Collection | None = None) -> list[str]:
        """Return the Parquet folder paths of a table, optionally limited to the given partitions."""
        folders = self._table(name)["folders"]
        selected = (
            folders if partitions is None else dict.fromkeys(map(str, partitions))
        )
        return [
            f"{self._location}/{folder}"
            for partition in selected
            for folder in folders.get(partition, ())
        ]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self.read_folders(name, self.paths(name, partitions))

    def read_folders(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read the given folders of a table. Later filters on its partition column benefit from partition pruning."""
        schema = self.schema(name)
        partition_by = self._table(name)["partition_by"]
        if not paths:
            return empty_dataframe(self.spark, schema)
        if partition_by not in schema.names:
            return self.spark.read.schema(schema).parquet(*map(literal_path, paths))
        partition_fields = [
            StructField(_WRITE_COLUMN, StringType()),
            StructField(_PARTITION_COLUMN, schema[partition_by].dataType),
        ]
        reader = self.spark.read.schema(StructType([*schema, *partition_fields]))
        df = reader.option("basePath", f"{self._location}/{name}").parquet(
            *map(literal_path, paths)
        )
        df = df.withColumn(partition_by, col(_PARTITION_COLUMN)).withMetadata(
            partition_by, schema[partition_by].metadata
        )
        return df.drop(_WRITE_COLUMN, _PARTITION_COLUMN)

    def partitions(self, name: str) -> list[str]:
        return list(self._table(name)["folders"])

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the existing partitions of a table that the rows of ``df`` belong to."""
        table = self._table(name)
        if not table["partition_by"] or not table["folders"]:
            return self.partitions(name)
        partition_expr = coalesce(
            expr(table["partition_by"]).cast("string"), lit(_NULL_PARTITION)
        )
        return [
            partition
            for (partition,) in df.select(partition_expr).distinct().collect()
            if partition in table["folders"]
        ]

    def folders_holding(
        self, name: str, keys_df: DataFrame, partitions: Collection
    ) -> list[str]:
        """Return the folders in the given partitions that contain a row matching ``keys_df``."""
        if not partitions:
            return []
        folder_expr = regexp_extract(input_file_name(), f".*/({_WRITE_COLUMN}=.*)/", 1)
        stored_keys_df = self.read(name, partitions).select(
            *keys_df.columns, folder_expr.alias("_folder")
        )
        matched_df = (
            lookup_join(stored_keys_df, keys_df, keys_df.columns, "left_semi")
            .select("_folder")
            .distinct()
        )
        return [
            f"{self._location}/{name}/{unquote(folder)}"
            for (folder,) in matched_df.collect()
        ]


class Transaction(StoreVersion):
    """The uncommitted next version of a store. Reads include the transaction's own writes."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        rebalance: bool = False,
    ) -> None:
        """Create or replace a table. See ``create`` for the arguments."""
        self.create(name, df.schema, partition_by, rebalance=rebalance)
        self.append(name, df)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        *,
        rebalance: bool = False,
    ) -> None:
        """Create an empty table, replacing any existing one.

        ``partition_by`` is a SQL expression with bounded cardinality. With ``rebalance``, writes first
        shuffle rows by partition to avoid producing many small files.
        """
        layout = {"partition_by": partition_by, "rebalance": rebalance}
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "folders": {},
            **layout,
        }

    def ensure(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        *,
        rebalance: bool = False,
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(name):
            self.create(name, schema, partition_by, rebalance=rebalance)

    def append(self, name: str, df: DataFrame) -> list[str]:
        """Append rows to a table and return the paths of the new folders."""
        new_folders = self._write(name, df)
        folders = self._table(name)["folders"]
        for partition, folder in new_folders.items():
            folders.setdefault(partition, []).append(folder)
        return [f"{self._location}/{folder}" for folder in new_folders.values()]

    def clear_partitions(self, name: str, partitions: Collection) -> None:
        for partition in partitions:
            self._table(name)["folders"].pop(str(partition), None)

    def clear_folders(self, name: str, paths: Collection[str]) -> None:
        folders_by_partition = self._table(name)["folders"]
        for folders in folders_by_partition.values():
            folders[:] = [
                folder
                for folder in folders
                if f"{self._location}/{folder}" not in paths
            ]
        self.clear_partitions(
            name,
            [
                partition
                for partition, folders in folders_by_partition.items()
                if not folders
            ],
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Collection
    ) -> None:
        """Clear the given partitions and append ``df``. Existing files in other partitions are unchanged."""
        self.clear_partitions(name, partitions)
        self.append(name, df)

    def withdraw(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self._tables.pop(name, None)

    def _write(self, name: str, df: DataFrame) -> dict[str, str]:
        table = self._table(name)
        folder = f"{name}/{_WRITE_COLUMN}={uuid.uuid4().hex}"
        target = self._location / folder
        df = df.to(self.schema(name))
        if not table["partition_by"]:
            df.write.parquet(str(target))
            return {_NULL_PARTITION: folder}
        df = df.withColumn(_PARTITION_COLUMN, expr(table["partition_by"]))
        if table["rebalance"]:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        partition_folders = target.children(f"{_PARTITION_COLUMN}=*")
        return {
            unquote(child.partition("=")[2]): f"{folder}/{child}"
            for child in partition_folders
        }


class WriteConflictError(RuntimeError):
    """Raised when concurrent transactions modify the same partition or ``notes`` entry."""


def _merged(base, ours, theirs):
    """Three-way merge two manifests, raising ``WriteConflictError`` if both changed the same entry."""
    if ours == base:
        return theirs
    if theirs == base:
        return ours
    if not all(isinstance(side, dict) for side in (base, ours, theirs)):
        raise WriteConflictError(
            "The store was changed by another update; run this one again"
        )
    entries = {
        key: _merged(base.get(key), ours.get(key), theirs.get(key))
        for key in {**theirs, **ours}
    }
    return {key: value for key, value in entries.items() if value is not None}


class Store:
    """A folder of Parquet tables with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)
        self._versions = self.location / "_versions"
        # Glob pattern for the manifest files. Each commit adds one.
        self.version_files = f"{literal_path(self._versions)}/*.json"
        self._publishing = threading.Lock()

    def latest_number(self) -> int:
        return int((self._versions.last_child("*.json") or "0").removesuffix(".json"))

    def _version_file(self, version_number: int) -> Location:
        return self._versions / f"{version_number:08d}.json"

    def version(self, version_number: int) -> StoreVersion:
        """Return a snapshot of the store as of the given version. Version 0 is the empty store."""
        contents = (
            json.loads(self._version_file(version_number).read_text())
            if version_number
            else {"tables": {}, "notes": {}}
        )
        return StoreVersion(self.spark, self.location, contents)

    def current(self) -> StoreVersion:
        return self.version(self.latest_number())

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        return self.current().read(name, partitions)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits. Nothing is committed if the block fails."""
        base = self.current().contents
        txn = Transaction(self.spark, self.location, copy.deepcopy(base))
        yield txn
        if txn.contents != base:
            with self._publishing:
                latest_version = self.latest_number()
                contents = _merged(
                    base, txn.contents, self.version(latest_version).contents
                )
                self._version_file(latest_version + 1).create_text(json.dumps(contents))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table in its own transaction and return the stored table."""
        with self.update() as txn:
            txn.replace(name, df, partition_by)
        return txn.read(name)

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference. Call only while no job is writing."""
        version = self.current()
        referenced_folders = {
            path.split(f"/{_PARTITION_COLUMN}=")[0]
            for name in version.names()
            for path in version.paths(name)
        }
        all_folders = (
            f"{self.location}/{name}/{write_id}"
            for name in self.location.children("[!_]*")
            for write_id in (self.location / name).children(f"{_WRITE_COLUMN}=*")
        )
        return [folder for folder in all_folders if folder not in referenced_folders]
