"""Infer leaderboard column types from their values and evolve the stats table schemas to match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DataType, LongType, StructField, StructType

from winledger.domain import FIRST_SEASON, LAST_SEASON, STATS_KINDS
from winledger.functions.text import is_decimal_string, parse_as
from winledger.operators.frames import literal_dataframe
from winledger.plans.stats_extract import OVERFLOW_FIELDS_TABLE, select_export_layouts
from winledger.session import run_concurrently
from winledger.sources import leaderboards
from winledger.sources.store import Store

# Placeholders that leaderboards use for missing values.
_NULL_MARKERS = ("", "--")
_REPORT_SCHEMA = "kind string, column_name string, status string, value_count long, inferred_type string, data_type string"


def profile_columns(fields_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the non-null count for each ``column_name`` and the narrowest type that fits all its values."""
    value = when(~col("field").isin(*_NULL_MARKERS), col("field"))
    value_count = F.count(value)
    inferred_type = (
        when(value_count == 0, None)
        .when(F.count(parse_as(value, LongType())) == value_count, "bigint")
        .when(count_if(is_decimal_string(value)) == value_count, "double")
        .otherwise("string")
    )
    return fields_df.groupBy(*group_columns, "column_name").agg(
        value_count.alias("value_count"), inferred_type.alias("inferred_type")
    )


def evolve_stats_schema(
    raw_store: Store,
    exports_df: DataFrame,
    snapshot_store: Store,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Add new columns from the files to the stats tables, and write snapshots with matching types.

    New columns are null in existing rows, and existing columns keep their types. Returns one row per table
    column with its ``status``: ``added``, ``known``, or ``absent`` from the files. Columns beyond the column
    limit are also profiled, with status ``overflow``; their values remain strings in ``overflow_fields``.
    """
    season_range = first_season, last_season
    leaderboards.validate_season_range(*season_range)
    with snapshot_store.update() as snapshot_txn, raw_store.update() as raw_txn:
        known_schemas = {kind: raw_txn.schema(kind) for kind in STATS_KINDS}
        layouts_df, snapshot_schemas = select_export_layouts(
            snapshot_txn, exports_df, known_schemas, season_range
        )

        def evolve_table(kind: str) -> list[tuple]:
            current_schema = raw_txn.schema(kind)
            fields_df = leaderboards.extract_raw_fields(
                exports_df, layouts_df, kind, snapshot_schemas[kind], *season_range
            )
            profiles = {
                name: (count, inferred_type)
                for name, count, inferred_type in sorted(
                    profile_columns(fields_df).collect()
                )
            }
            new_fields = [
                StructField(name, DataType.fromDDL(inferred_type or "string"))
                for name, (_, inferred_type) in profiles.items()
                if name not in current_schema.names
            ]
            if new_fields:
                raw_txn.replace(
                    kind,
                    raw_txn.read(kind).to(StructType([*current_schema, *new_fields])),
                    "season",
                )
            evolved_schema = StructType(
                [*leaderboards.drop_lineage_fields(current_schema), *new_fields]
            )
            snapshot_txn.replace(
                kind,
                leaderboards.parse_stats_lines(
                    exports_df, layouts_df, kind, evolved_schema, *season_range
                ),
            )

            def to_report_row(field: StructField) -> tuple:
                status = (
                    "added"
                    if field in new_fields
                    else "known" if field.name in profiles else "absent"
                )
                return (
                    kind,
                    field.name,
                    status,
                    *profiles.get(field.name, (0, None)),
                    field.dataType.simpleString(),
                )

            return list(map(to_report_row, evolved_schema))

        reports = run_concurrently(raw_store.spark, evolve_table, STATS_KINDS)
    report_df = literal_dataframe(
        raw_store.spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )
    if not snapshot_txn.has(OVERFLOW_FIELDS_TABLE):
        return report_df
    overflow_df = profile_columns(snapshot_txn.read(OVERFLOW_FIELDS_TABLE), "kind")
    return report_df.unionByName(
        overflow_df.withColumns({"status": lit("overflow"), "data_type": lit("string")})
    )
