"""Append-only, merge-on-read tables, where the cost of a micro-batch depends on its size rather than the table's.

Each batch appends one delta folder, and readers merge the deltas by adding up partial sums or keeping the latest
version of each key. Every 8th batch compacts the last eight folders, every 64th the last eight compacted folders,
and so on. Both the folder count and write amplification therefore grow logarithmically with the number of batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from winledger.operators.joins import lookup_join
from winledger.sources.store import Transaction

VERSION_COLUMN = "delta_no"

_FOLDERS_PER_MERGE = 8
_MAX_IN_FILTER_VALUES = 500


def _get_delta_count_key(name: str) -> str:
    return f"deltas_of_{name}"


def get_next_version(txn: Transaction, name: str) -> int:
    """Return the version number of a table's next delta."""
    return txn.notes.get(_get_delta_count_key(name), 0) + 1


def append_delta(
    txn: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Append a delta to an unpartitioned table and return its rows as stored. Compaction applies ``merge_fn``.

    Files are sorted by ``keys`` so that selective key lookups can skip most of each file.
    """
    appended_df = txn.read_folders(
        name, txn.append(name, rows.sortWithinPartitions(*keys))
    )
    delta_count = txn.notes[_get_delta_count_key(name)] = get_next_version(txn, name)
    num_to_compact = 1
    while delta_count % _FOLDERS_PER_MERGE == 0:
        delta_count = delta_count // _FOLDERS_PER_MERGE
        num_to_compact = num_to_compact + _FOLDERS_PER_MERGE - 1
    if num_to_compact > 1:
        folders = txn.paths(name)[-num_to_compact:]
        merged_df = merge_fn(txn.read_folders(name, folders))
        txn.clear_folders(name, folders)
        txn.append(
            name, merged_df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        )
    return appended_df


def get_latest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest delta that contains the key. Rows with a null key are always kept."""
    version_range_df = rows.groupBy(*keys).agg(
        F.max(VERSION_COLUMN).alias("_latest"), F.min(VERSION_COLUMN).alias("_earliest")
    )
    updated_keys_df = version_range_df.filter("_latest > _earliest").drop("_earliest")
    return (
        lookup_join(rows, updated_keys_df, keys)
        .filter(f"_latest is null or {VERSION_COLUMN} = _latest")
        .select(*rows.columns)
    )


def build_pushdown_filter(column: str, values_df: DataFrame) -> Column:
    """Build an ``IN`` filter for predicate pushdown before a join, or a no-op filter if there are too many values."""
    distinct_rows = values_df.distinct().take(_MAX_IN_FILTER_VALUES + 1)
    return (
        col(column).isin([value for (value,) in distinct_rows])
        if len(distinct_rows) <= _MAX_IN_FILTER_VALUES
        else lit(True)
    )
