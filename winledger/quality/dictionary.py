"""Data dictionary for materialized tables, with each column's description, type, assertion count and null count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from winledger.operators.frames import literal_dataframe, union_tagged
from winledger.quality.suite import Assertions
from winledger.sources.store import COMMENT, StoreVersion, get_description_key

_DECLARED_COLUMNS_SCHEMA = "model string, column_name string, data_type string, model_description string, description string, assertions long"


def _null_counts(df: DataFrame) -> DataFrame:
    null_count_entries = ", ".join(
        f"'{name}', count(*) - count({name})" for name in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) as row_count", f"map({null_count_entries}) as nulls"
    )
    return counts_df.select(
        "row_count", explode("nulls").alias("column_name", "null_count")
    )


def build_data_dictionary(
    store_version: StoreVersion, assertions: Assertions
) -> DataFrame:
    """Return one row per column of each model in ``assertions``, scanning each model only once."""
    column_metadata = [
        (
            model,
            field.name,
            field.dataType.simpleString(),
            store_version.notes.get(get_description_key(model)),
            field.metadata.get(COMMENT),
            sum(field.name in rule.columns for rule in rules),
        )
        for model, rules in assertions.items()
        for field in store_version.read(model).schema
    ]
    null_counts_df = union_tagged(
        {model: _null_counts(store_version.read(model)) for model in assertions},
        "model",
    )
    return broadcast(
        literal_dataframe(
            store_version.spark, column_metadata, _DECLARED_COLUMNS_SCHEMA
        )
    ).join(null_counts_df, ["model", "column_name"])
