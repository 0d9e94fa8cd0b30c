"""Individual metrics for spot-checking raw tables after a load without running the full validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    trim,
)

from winledger.domain import NO_STATS_ID_PREFIX, SALARY_CEILING
from winledger.functions.text import has_id_prefix, quoted
from winledger.operators.frames import union_tagged
from winledger.quality.rules import NamedTables


def table_row_counts(tables: NamedTables) -> DataFrame:
    """Return each table's row count, sorted by table name. Spark reads the counts from the Parquet footers."""
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tagged(row_counts, "table_name").orderBy("table_name")


def rows_per_season(tables: NamedTables) -> DataFrame:
    """Count rows per table and season."""
    seasons_df = union_tagged(
        {name: df.select("season") for name, df in tables.items()}, "table_name"
    )
    return seasons_df.groupBy("table_name", "season").agg(count("*").alias("row_count"))


def teams_per_season(df: DataFrame) -> DataFrame:
    """Count distinct teams per season."""
    return df.groupBy("season").agg(count_distinct("team").alias("teams"))


def prefixed_id_counts(
    payroll_players: DataFrame, prefix: str = NO_STATS_ID_PREFIX
) -> DataFrame:
    """Count rows per season whose raw, untrimmed id has the no-statistics prefix, omitting seasons with none."""
    prefixed_df = payroll_players.filter(has_id_prefix("player_id", prefix))
    return prefixed_df.groupBy("season").agg(count("*").alias("prefixed_rows"))


def null_blank_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count null and blank (empty or only spaces) values in each of ``columns``, or in all columns by default."""
    dtypes = dict(df.dtypes)
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(quoted(name))).alias("null_rows"),
            count_if(
                trim(quoted(name)) == "" if dtypes[name] == "string" else lit(False)
            ).alias("blank_rows"),
        )
        for name in columns or df.columns
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def negative_value_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the negative values in each of ``columns``."""
    counts_df = df.agg(*(count_if(col(name) < 0).alias(name) for name in columns))
    return counts_df.unpivot([], list(columns), "column_name", "negative_rows")


def high_value_outliers(
    df: DataFrame, column: str, limit: float = SALARY_CEILING
) -> DataFrame:
    """Return the rows where ``column`` is strictly greater than ``limit``, largest first."""
    return df.filter(col(column) > limit).orderBy(desc(column))
