"""Helpers for per-column aggregation of wide tables with hundreds of numeric columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import NumericType

from winledger.functions.text import quoted, string_array_literal
from winledger.operators.frames import union_all

# Stay below Spark's 100-column limit for whole-stage code generation.
_COLUMNS_PER_SCAN = 56


def numeric_columns(df: DataFrame, except_for: Collection[str]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in except_for
    ]


def unpivot_non_null(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_cols`` into one row per non-null ``value``, with its ``column_no`` and the ``id_cols``.

    The columns are read in batches. This adds no cost with a columnar format and is several times faster
    than reading all of them in one scan.
    """

    def unpivot_batch(start: int) -> DataFrame:
        values_sql = ", ".join(
            f"double({quoted(name)})"
            for name in value_cols[start : start + _COLUMNS_PER_SCAN]
        )
        exploded_df = df.selectExpr(
            *id_cols, f"posexplode(array({values_sql})) as (place, value)"
        )
        return exploded_df.selectExpr(
            *id_cols, f"place + {start} as column_no", "value"
        )

    return union_all(
        map(unpivot_batch, range(0, len(value_cols), _COLUMNS_PER_SCAN))
    ).filter("value is not null")


def explode_column_names(columns: Sequence[str]) -> Column:
    """Return a generator expression of ``column_no`` and ``column_name``, so all-null columns also get rows."""
    return posexplode(string_array_literal(columns)).alias("column_no", "column_name")
