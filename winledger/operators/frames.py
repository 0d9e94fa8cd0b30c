"""General-purpose DataFrame helpers."""

import functools
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, sha2, struct, to_json, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Like ``union_all``, with a leading column that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, the predicate is pushed down to the scan."""
    return df.where(functools.reduce(operator.and_, map(isnotnull, columns)))


def filter_by_values(
    df: DataFrame, filters: Mapping[str, Collection | None]
) -> DataFrame:
    """Keep rows whose value in each given column is one of its allowed values. None allows any value."""
    for column, allowed_values in filters.items():
        if allowed_values is not None:
            df = df.where(col(column).isin(list(allowed_values)))
    return df


def row_digest(schema: StructType) -> Column:
    """Return a SHA-256 digest that matches exactly when rows are equal in the schema's columns, including nulls."""
    # Adding zero normalises -0.0 to 0.0.
    values = [
        (col(f.name) + 0.0).alias(f.name) if f.dataType == DoubleType() else f.name
        for f in schema
    ]
    return unhex(sha2(to_json(struct(*values)), 256))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow embeds them in the plan, whereas a list would need Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
