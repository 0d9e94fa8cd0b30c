"""Extract the batting and pitching snapshots from a directory of leaderboard files."""

import logging
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winledger.domain import FIRST_SEASON, LAST_SEASON
from winledger.functions.headers import INVALID_CHARACTER_PATTERN
from winledger.operators.frames import union_tagged
from winledger.session import run_concurrently
from winledger.sources import leaderboards
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store, Transaction
from winledger.sources.tables import Tables

log = logging.getLogger(__name__)

OVERFLOW_FIELDS_TABLE = "overflow_fields"


class SnapshotSummary(NamedTuple):
    """A snapshot's row and column counts, and any column names that need quoting in SQL."""

    rows: int
    columns: int
    unusual_names: list[str]


def select_export_layouts(
    txn: Transaction,
    exports_df: DataFrame,
    known_schemas: Mapping[str, StructType],
    season_range: tuple[int, int],
) -> tuple[DataFrame, dict[str, StructType]]:
    """Return the header layouts to extract and the snapshot schema for each stats kind.

    If the files exceed the column limit for a table, values of the excess columns are written to ``overflow_fields``.
    """
    layouts_df = materialize_scratch_table(
        leaderboards.get_header_layouts(exports_df), "layouts"
    )
    columns, has_overflow = leaderboards.select_snapshot_columns(
        layouts_df, known_schemas
    )
    snapshot_schemas = leaderboards.build_snapshot_schemas(columns, known_schemas)
    txn.withdraw(OVERFLOW_FIELDS_TABLE)
    if has_overflow:
        log.warning(
            "The files have too many headers for one table; %s holds the other fields",
            OVERFLOW_FIELDS_TABLE,
        )
        overflow_dfs = {
            kind: leaderboards.overflow_fields(
                exports_df, layouts_df, kind, snapshot_schemas[kind], *season_range
            )
            for kind in snapshot_schemas
        }
        txn.replace(OVERFLOW_FIELDS_TABLE, union_tagged(overflow_dfs, "kind"))
    return layouts_df, snapshot_schemas


def extract_stats(
    spark: SparkSession,
    source: str,
    target: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    known_schemas: Mapping[str, StructType] | None = None,
) -> dict[str, SnapshotSummary]:
    """Overwrite the ``batting`` and ``pitching`` snapshots at ``target`` with the files under ``source``.

    Each snapshot has the union of the columns in all files of its kind. Types come from ``known_schemas``, and
    unknown columns are strings. ``known_schemas`` defaults to the schemas of the stats tables at ``source``, or to
    the standard schemas if there are none. Values beyond the limit of a few thousand columns are written as rows
    to ``overflow_fields``.
    """
    leaderboards.validate_season_range(first_season, last_season)
    exports_df = leaderboards.read_leaderboard_files(spark, source)
    known_schemas = known_schemas or leaderboards.get_known_schemas(
        Tables(spark, source)
    )

    with Store(spark, target).update() as txn:
        layouts_df, snapshot_schemas = select_export_layouts(
            txn, exports_df, known_schemas, (first_season, last_season)
        )

        def write_snapshot(kind: str) -> SnapshotSummary:
            schema = snapshot_schemas[kind]
            nonstandard_names = [
                name
                for name in schema.names
                if re.search(INVALID_CHARACTER_PATTERN, name)
            ]
            if nonstandard_names:
                log.warning(
                    "These %s columns hold characters other than a-z, 0-9 and '_': %s",
                    kind,
                    nonstandard_names,
                )
            stats_df = leaderboards.parse_stats_lines(
                exports_df, layouts_df, kind, schema, first_season, last_season
            )
            txn.replace(kind, stats_df)
            summary = SnapshotSummary(
                txn.read(kind).count(), len(schema), nonstandard_names
            )
            log.info(
                "The %s snapshot has %d rows and %d columns",
                kind,
                summary.rows,
                summary.columns,
            )
            return summary

        return dict(
            zip(
                snapshot_schemas,
                run_concurrently(spark, write_snapshot, snapshot_schemas),
            )
        )
