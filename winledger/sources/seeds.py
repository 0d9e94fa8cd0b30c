"""Manually maintained seed CSV files with string columns, such as the team list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from winledger import schemas
from winledger.sources.store import Store

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed_csv(
    spark: SparkSession, path: str, schema: StructType = schemas.DIM_TEAMS
) -> DataFrame:
    """Read a seed CSV verbatim, preserving whitespace and treating empty fields as empty strings.

    The read fails on a header mismatch, an incorrect field count or an unescaped quote.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return spark.read.csv(
        path, schema, multiLine=True, **strict_options, **_CSV_OPTIONS
    ).fillna("")


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV to a new directory for manual editing and reloading."""
    df.write.csv(path, quoteAll=True, emptyValue="", **_CSV_OPTIONS)


def load_team_list(spark: SparkSession, csv_path: str, raw_location: str) -> DataFrame:
    """Overwrite ``dim_teams`` from a CSV file. If the file is malformed, the existing table is left unchanged."""
    return Store(spark, raw_location).replace(
        "dim_teams", read_seed_csv(spark, csv_path)
    )
