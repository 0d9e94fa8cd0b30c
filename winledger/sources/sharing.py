"""Expose stored tables to external tools as Parquet exports or catalog views."""

from pyspark.sql import SparkSession

from winledger.functions.text import quoted
from winledger.session import run_concurrently
from winledger.sources.files import literal_path
from winledger.sources.store import COMMENT, Store, StoreVersion, get_description_key


def export_tables(spark: SparkSession, location: str, output_dir: str) -> list[str]:
    """Export each table in a store to a new plain Parquet directory ``<name>.parquet`` and return the table names."""
    version = Store(spark, location).current()
    run_concurrently(
        spark,
        lambda name: version.read(name).write.parquet(f"{output_dir}/{name}.parquet"),
        version.names(),
    )
    return version.names()


def _build_select_sql(version: StoreVersion, name: str) -> str:
    schema = version.schema(name)
    columns = ", ".join(map(quoted, schema.names))
    selects = [
        f"SELECT {columns} FROM parquet.{quoted(literal_path(path))}"
        for path in version.paths(name)
    ]
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return " UNION ALL ".join(selects) or f"SELECT {null_columns} LIMIT 0"


def _build_comment_clause(comment: str | None) -> str:
    return (
        ""
        if comment is None
        else " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def register_tables(spark: SparkSession, location: str, database: str) -> list[str]:
    """Register each table in a store as a view over its current files in a Spark catalog database.

    No data is copied, and descriptions become comments. The views stay pinned to this version until they are
    registered again.
    """
    version = Store(spark, location).current()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in version.names():
        columns = ", ".join(
            quoted(field.name) + _build_comment_clause(field.metadata.get(COMMENT))
            for field in version.schema(name)
        )
        view_spec = f"{quoted(database)}.{quoted(name)} ({columns}){_build_comment_clause(version.notes.get(get_description_key(name)))}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_spec} AS {_build_select_sql(version, name)}"
        )
    return version.names()
