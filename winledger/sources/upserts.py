"""Copy-on-write upserts into stored tables, which remain plain Parquet for readers.

An upsert writes its rows to new folders and rewrites an existing folder only if it contains a matching key.
Inserting new keys therefore writes only their rows, and updating them later leaves most of the table untouched.
Small folders are compacted during upserts, so the folder count grows logarithmically with table size.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from winledger.operators.joins import lookup_join
from winledger.sources.files import Location
from winledger.sources.store import Transaction

_FOLDERS_PER_MERGE = 8


def select_folders_to_compact(folder_sizes: Mapping[str, int]) -> list[str]:
    """Select as many of the smallest folders as possible such that none exceeds half of their total size.

    Each compaction thus at least doubles the size of a row's folder, which bounds write amplification.
    Return an empty list if fewer than ``_FOLDERS_PER_MERGE`` folders qualify.
    """
    candidates = sorted(folder_sizes, key=folder_sizes.get)
    cumulative_sizes = list(accumulate(folder_sizes[folder] for folder in candidates))
    while candidates and 2 * folder_sizes[candidates[-1]] > cumulative_sizes.pop():
        candidates.pop()
    return candidates if len(candidates) >= _FOLDERS_PER_MERGE else []


def _compact_small_folders(
    txn: Transaction, name: str, partitions: Sequence[str]
) -> None:
    folders_to_compact = []
    for folders in (txn.paths(name, [partition]) for partition in partitions):
        if len(folders) >= _FOLDERS_PER_MERGE:
            folders_to_compact += select_folders_to_compact(
                {folder: Location(txn.spark, folder).size() for folder in folders}
            )
    if folders_to_compact:
        txn.clear_folders(name, folders_to_compact)
        txn.append(name, txn.read_folders(name, folders_to_compact).hint("rebalance"))


def upsert_by_key(
    txn: Transaction, name: str, keys: DataFrame, rows: DataFrame
) -> None:
    """Delete the stored rows that match ``keys``, then append ``rows``.

    The lookup scans only the key columns of the affected partitions, so each key must determine its partition.
    """
    partitions = txn.partitions_of(name, keys)
    if matched_folders := txn.folders_holding(name, keys, partitions):
        txn.clear_folders(name, matched_folders)
        txn.append(
            name,
            lookup_join(
                txn.read_folders(name, matched_folders), keys, keys.columns, "left_anti"
            ),
        )
    txn.append(name, rows)
    _compact_small_folders(txn, name, partitions)
