"""Write and read Parquet snapshots, infer their schemas and align them to a target table's schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import FractionalType, IntegralType, StructType

from winledger.functions.text import quoted
from winledger.operators.frames import union_all
from winledger.sources.files import Location, literal_path
from winledger.sources.store import Transaction

# Lineage columns: each snapshot row's source file and its row index within that file.
FILE_URI = "_file_uri"
ROW_NO = "_row_no"


def write_snapshot(transaction: Transaction, name: str, df: DataFrame) -> None:
    """Overwrite a snapshot. If ``df`` is empty, skip the write and remove any existing snapshot with that name."""
    if df.isEmpty():
        transaction.withdraw(name)
    else:
        transaction.replace(name, df)


def list_snapshot_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``file_name`` and ``FILE_URI`` of a snapshot's files without opening them."""
    files_df = spark.read.load(
        [*map(literal_path, paths)], format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path as file_name", f"_metadata.file_path as {FILE_URI}"
    )


def read_snapshot(
    spark: SparkSession,
    paths: Sequence[str],
    include_files: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read Parquet files or directories with schema merging, optionally limited to ``include_files``.

    Partition directories such as ``season=2024`` become columns, and ``FILE_URI`` and ``ROW_NO`` are added.
    Passing a known ``schema`` avoids reading every footer up front.
    """
    dfs = []
    for root in (Location(spark, path) for path in paths):
        files = (
            [str(root)]
            if include_files is None
            else [file_path for file_path in include_files if root.holds(file_path)]
        )
        options = {"basePath": str(root)} if root.is_folder() else {}
        if files:
            reader = (
                spark.read.option("mergeSchema", True)
                if schema is None
                else spark.read.schema(schema)
            )
            df = reader.options(**options).parquet(*map(literal_path, files))
            dfs.append(
                df.selectExpr(
                    "*",
                    f"_metadata.file_path as {FILE_URI}",
                    f"_metadata.row_index as {ROW_NO}",
                )
            )
    return union_all(dfs)


def infer_parquet_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Infer a snapshot's schema, reading only the Parquet footers."""
    return read_snapshot(spark, paths).drop(FILE_URI, ROW_NO).schema


class SchemaAlignment(NamedTuple):
    """Rows aligned to a target schema, and an expression over the source rows that reports cast errors.

    ``problem`` is None if no source column required a cast, in which case no validation is needed.
    """

    rows: DataFrame
    problem: Column | None


def align_by_name(df: DataFrame, schema: StructType) -> SchemaAlignment:
    """Align rows to a schema by case-insensitive name, filling missing columns with null and dropping extra ones."""
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, cast_errors = [], []
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        target_type = field.dataType.simpleString()
        if source_field and source_field.dataType == field.dataType:
            select_exprs.append(f"{quoted(source_field.name)} as {quoted(field.name)}")
            continue
        cast_expr = f"try_cast({quoted(source_field.name) if source_field else 'null'} as {target_type})"
        select_exprs.append(f"{cast_expr} as {quoted(field.name)}")
        if source_field:
            source_value = col(quoted(source_field.name))
            is_lossy_cast = source_value.isNotNull() & expr(cast_expr).isNull()
            if isinstance(source_field.dataType, FractionalType) and isinstance(
                field.dataType, IntegralType
            ):
                is_lossy_cast = is_lossy_cast | (expr(cast_expr) != source_value)
            message = concat(
                lit("'"),
                source_value.cast("string"),
                lit(f"' in {field.name} is no {target_type}"),
            )
            cast_errors.append(when(is_lossy_cast, message))
    return SchemaAlignment(
        df.selectExpr(*select_exprs), coalesce(*cast_errors) if cast_errors else None
    )
