"""Parse leaderboard CSV files with varying header layouts into typed player-season rows."""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from winledger import schemas
from winledger.domain import FIRST_SEASON, LAST_SEASON, STATS_KINDS, VOLUME_COLUMN
from winledger.functions import csv_text, headers
from winledger.functions.text import parse_as, quoted, string_array_literal
from winledger.sources.landing import list_landing_files
from winledger.sources.tables import Tables

# Source metadata for each line. Normalized headers cannot collide with these names.
LINEAGE_COLUMNS = ("_file_path", "_modified_at", "_line_no")

_FIRST_RECORDED_SEASON = 1871
# A schema is held on the driver and planned as a whole, so it cannot grow to fit arbitrary file headers.
# ``overflow_fields`` preserves the values of any excess columns as rows.
_MAX_SCHEMA_COLUMNS = 5_000
_LAYOUT_KEYS = ["kind", "layout_id"]


def read_leaderboard_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a location's ``leaderboard_exports`` table, falling back to the CSV files under that location.

    A file's kind is the last occurrence of 'batting' or 'pitching' in its path.
    """
    tables = Tables(spark, location)
    if tables.has("leaderboard_exports"):
        return tables.read("leaderboard_exports")
    return list_landing_files(spark, location, "*.csv").select(
        "file_path",
        regexp_extract(lower("file_path"), f".*({'|'.join(STATS_KINDS)})", 1).alias(
            "kind"
        ),
        "modified_at",
        regexp_replace(col("file_bytes").cast("string"), r"\A\uFEFF", "").alias(
            "csv_text"
        ),
    )


def validate_season_range(first_season: int, last_season: int) -> None:
    """Raise ValueError if the range is reversed, starts before the first recorded season or ends in the future."""
    current_year = datetime.date.today().year
    if not _FIRST_RECORDED_SEASON <= first_season <= last_season <= current_year:
        raise ValueError(
            f"Seasons must run forwards within {_FIRST_RECORDED_SEASON} to {current_year}, "
            f"not from {first_season} to {last_season}"
        )


def normalize_column_names(stats_df: DataFrame, kind: str | None = None) -> DataFrame:
    """Apply this module's header normalization to a leaderboard loaded from another source."""
    normalized_names = headers.column_names(
        string_array_literal(stats_df.columns), lit(kind).cast("string")
    )
    return stats_df.toDF(
        *stats_df.sparkSession.range(1).select(normalized_names).first()[0]
    )


def _build_row_filter(
    get_column: Callable[[str], Column],
    kind: str,
    season_range: tuple[int, int],
    min_volume: float,
) -> Column:
    validate_season_range(*season_range)
    meets_min_volume = get_column(VOLUME_COLUMN[kind]) >= min_volume
    return (
        get_column("idfg").isNotNull()
        & get_column("season").between(*season_range)
        & meets_min_volume
    )


def ingest_stats(
    stats_df: DataFrame,
    kind: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    min_volume: float = 1,
) -> DataFrame:
    """Apply the CSV header normalization and row filter to a typed leaderboard, e.g. from Parquet or a database."""
    return normalize_column_names(stats_df, kind).filter(
        _build_row_filter(col, kind, (first_season, last_season), min_volume)
    )


def _with_header(exports_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` line and its hash as a compact ``layout_id``."""
    header = csv_text.extract_header_line(col("csv_text"))
    return exports_df.withColumn("header", header).withColumn(
        "layout_id", unhex(sha2("header", 256))
    )


def get_header_layouts(exports_df: DataFrame) -> DataFrame:
    """Return each distinct kind and header line, with its ``raw_names`` and normalized ``names``.

    Millions of files share a few layouts, so names are normalized once per layout.
    """
    return (
        _with_header(exports_df)
        .select(*_LAYOUT_KEYS, "header")
        .distinct()
        .withColumn("raw_names", csv_text.fields(col("header")))
        .withColumn("names", headers.column_names(col("raw_names"), col("kind")))
    )


def get_file_columns(exports_df: DataFrame) -> DataFrame:
    """Return the raw and normalized name of each file's header fields, flagging any remaining invalid characters."""
    file_layouts_df = _with_header(exports_df).join(
        get_header_layouts(exports_df), _LAYOUT_KEYS
    )
    return file_layouts_df.select(
        "file_path", posexplode(arrays_zip("raw_names", "names"))
    ).select(
        "file_path",
        (col("pos") + 1).alias("position"),
        col("col.raw_names").alias("raw_name"),
        col("col.names").alias("column_name"),
        col("col.names")
        .rlike(headers.INVALID_CHARACTER_PATTERN)
        .alias("needs_warning"),
    )


def drop_lineage_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in LINEAGE_COLUMNS])


def get_known_schemas(tables: Tables) -> dict[str, StructType]:
    """Return the schema of each stats table, falling back to the default schema if the table does not exist."""
    return {
        kind: (
            drop_lineage_fields(tables.read(kind).schema)
            if tables.has(kind)
            else default_schema
        )
        for kind, default_schema in schemas.STATS_SCHEMAS.items()
    }


def select_snapshot_columns(
    layouts_df: DataFrame, known_schemas: Mapping[str, StructType]
) -> tuple[list[Row], bool]:
    """Return the kind and name of each snapshot column, and whether any columns were left out.

    Columns in ``known_schemas`` are always included. If the combined layouts exceed the column limit, layouts
    with a player ID take priority, narrowest first.
    """
    known_names = [
        f"{kind} {name}"
        for kind, schema in known_schemas.items()
        for name in schema.names
    ]
    is_known = array_contains(
        string_array_literal(known_names), concat_ws(" ", "kind", "name")
    )
    precedence = struct(
        ~array_contains("names", "idfg"), size("names"), "layout_id"
    ).alias("precedence")
    stats_layouts_df = layouts_df.filter(col("kind").isin(*STATS_KINDS))
    names_df = stats_layouts_df.select(
        "kind", precedence, explode("names").alias("name")
    )
    precedence_df = names_df.groupBy("kind", "name").agg(
        F.min("precedence").alias("first_use")
    )
    max_columns = max(_MAX_SCHEMA_COLUMNS, len(known_names))
    columns = (
        precedence_df.withColumn("is_known", is_known)
        .orderBy(desc("is_known"), "first_use")
        .take(max_columns + 1)
    )
    if len(columns) <= max_columns:
        return columns, False
    return [
        column
        for column in columns
        if column.is_known or column.first_use != columns[-1].first_use
    ], True


def build_snapshot_schemas(
    columns: Sequence[Row], known_schemas: Mapping[str, StructType]
) -> dict[str, StructType]:
    """Build a schema per kind from the required and given columns. Columns not in ``known_schemas`` are strings."""

    def build_schema(kind: str) -> StructType:
        selected_names = {
            "idfg",
            "season",
            VOLUME_COLUMN[kind],
            *(column.name for column in columns if column.kind == kind),
        }
        known_fields = [
            field for field in known_schemas[kind] if field.name in selected_names
        ]
        extra_fields = [
            StructField(name, StringType())
            for name in sorted(selected_names - set(known_schemas[kind].names))
        ]
        return StructType(known_fields + extra_fields)

    return {kind: build_schema(kind) for kind in known_schemas}


def _extract_data_lines(exports_df: DataFrame) -> DataFrame:
    """Explode files into non-header lines, rebalanced so that a large file is not parsed by a single task."""
    # A non-outer explode would make Spark split every file twice, the first time just to check that it has lines.
    lines_df = _with_header(exports_df).select(
        col("file_path").alias("_file_path"),
        col("modified_at").alias("_modified_at"),
        "layout_id",
        posexplode_outer(csv_text.lines(col("csv_text"))).alias("_line_no", "line"),
    )
    return lines_df.filter(col("_line_no") > 0).hint(
        "rebalance", "_file_path", "_line_no"
    )


def _get_field_value(index: Column, data_type: DataType) -> Column:
    """Parse a line's value for the schema column at ``index``, using that column's position in the source file."""
    return parse_as(get("fields", get("places", index)), data_type)


def _cast_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast fields to typed columns. There are hundreds, so parse one array per type to keep generated code small."""

    def parse_values(indices: list[int], data_type: DataType) -> Column:
        return transform(
            expr(f"array({', '.join(map(str, indices))})"),
            lambda index: _get_field_value(index, data_type),
        )

    indices_by_type: dict[DataType, list[int]] = {}
    select_exprs = []
    for index, field in enumerate(schema):
        indices = indices_by_type.setdefault(field.dataType, [])
        select_exprs.append(
            f"{quoted(field.dataType.simpleString())}[{len(indices)}] as {quoted(field.name)}"
        )
        indices.append(index)
    typed_arrays = [
        parse_values(indices, data_type).alias(data_type.simpleString())
        for data_type, indices in indices_by_type.items()
    ]
    return lines_df.select(*typed_arrays, *LINEAGE_COLUMNS).selectExpr(
        *select_exprs, *LINEAGE_COLUMNS
    )


def _get_column_index(name: Column) -> Column:
    """Return the zero-based index of the named column in a layout, or -1 if it is missing."""
    return array_position("names", name).cast("int") - 1


def _filter_data_lines(
    exports_df: DataFrame,
    layouts_df: DataFrame,
    kind: str,
    schema: StructType,
    season_range: tuple[int, int],
    min_volume: float,
) -> DataFrame:
    """Return matching lines split into ``fields``, with each schema column's index in the file as ``places``."""
    column_indices = transform(string_array_literal(schema.names), _get_column_index)
    lines_df = _extract_data_lines(exports_df.filter(col("kind") == kind)).join(
        layouts_df.filter(col("kind") == kind).select(
            "layout_id", column_indices.alias("places")
        ),
        "layout_id",
    )
    # The generator blocks predicate pushdown, so the filter below reuses the fields instead of re-splitting the line.
    fields = explode(array(csv_text.fields(col("line"))))
    split_df = lines_df.select(
        *LINEAGE_COLUMNS, "layout_id", "places", fields.alias("fields")
    )

    def get_column(name: str) -> Column:
        return _get_field_value(lit(schema.names.index(name)), schema[name].dataType)

    return split_df.filter(
        _build_row_filter(get_column, kind, season_range, min_volume)
    )


def parse_stats_lines(
    exports_df: DataFrame,
    layouts_df: DataFrame,
    kind: str,
    schema: StructType,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    min_volume: float = 1,
) -> DataFrame:
    """Parse the lines of one kind that have a player ID, a season in range and at least ``min_volume`` playing time.

    The result has the ``schema`` columns (null where missing from a file), followed by ``LINEAGE_COLUMNS``.
    """
    return _cast_fields(
        _filter_data_lines(
            exports_df,
            layouts_df,
            kind,
            schema,
            (first_season, last_season),
            min_volume,
        ),
        schema,
    )


def extract_raw_fields(
    exports_df: DataFrame,
    layouts_df: DataFrame,
    kind: str,
    schema: StructType,
    first_season: int,
    last_season: int,
) -> DataFrame:
    """Return the raw ``field`` for each ``parse_stats_lines`` row and each schema ``column_name`` in its file."""
    lines_df = _filter_data_lines(
        exports_df, layouts_df, kind, schema, (first_season, last_season), min_volume=1
    )
    fields = transform(
        "places",
        lambda index: when(index >= 0, coalesce(get("fields", index), lit(""))),
    )
    cells_df = lines_df.select(posexplode_outer(fields).alias("index", "field")).filter(
        "field is not null"
    )
    return cells_df.select(
        get(string_array_literal(schema.names), "index").alias("column_name"), "field"
    )


def overflow_fields(
    exports_df: DataFrame,
    layouts_df: DataFrame,
    kind: str,
    schema: StructType,
    first_season: int,
    last_season: int,
) -> DataFrame:
    """Like ``extract_raw_fields``, but for columns not in ``schema`` and with each line's ``LINEAGE_COLUMNS``."""
    extra_names = array_except("names", string_array_literal(schema.names))
    extra_columns = transform(
        extra_names,
        lambda name: struct(
            name.alias("column_name"), _get_column_index(name).alias("place")
        ),
    )
    overflow_layouts_df = (
        layouts_df.filter(col("kind") == kind)
        .withColumn("others", extra_columns)
        .filter(size("others") > 0)
    )
    lines_df = _filter_data_lines(
        exports_df,
        overflow_layouts_df,
        kind,
        schema,
        (first_season, last_season),
        min_volume=1,
    )
    joined_df = lines_df.join(
        overflow_layouts_df.select("layout_id", "others"), "layout_id"
    )

    def build_cell(extra_column: Column) -> Column:
        field = coalesce(get("fields", extra_column["place"]), lit(""))
        return struct(
            extra_column["column_name"].alias("column_name"), field.alias("field")
        )

    return joined_df.select(
        *LINEAGE_COLUMNS, inline_outer(transform("others", build_cell))
    )
