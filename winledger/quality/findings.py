"""Cross-model reports of the rows and values that fail assertions, so they can be fixed at the source."""

import dataclasses
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from winledger.operators.frames import filter_not_null, union_all, union_tagged
from winledger.quality.assertions import EXPECTED_TEAM_COUNT, EXPECTED_LEAGUE_SIZES
from winledger.quality.rules import (
    AcceptedValues,
    NamedTables,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from winledger.quality.suite import Assertions


def _iter_rules_of_type(
    assertions: Assertions, rule_type: type[Rule]
) -> Iterator[tuple[str, Rule]]:
    return (
        (model, rule)
        for model, rules in assertions.items()
        for rule in rules
        if isinstance(rule, rule_type)
    )


def find_missing_values(tables: NamedTables, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, including all of those columns to identify the source row."""
    null_columns = explode(array(*(NotNull(column).witness() for column in columns)))
    has_null = " or ".join(f"{column} is null" for column in columns)
    nulls_by_model = {
        model: df.filter(has_null).select(null_columns.alias("column_name"), *columns)
        for model, df in tables.items()
    }
    return union_tagged(nulls_by_model, "model").filter(col("column_name").isNotNull())


def find_duplicate_keys(tables: NamedTables, assertions: Assertions) -> DataFrame:
    """Return the keys that violate a uniqueness assertion, with their ``row_count``."""
    return union_all(
        rule.violations(tables[model], tables).select(lit(model).alias("model"), "*")
        for model, rule in _iter_rules_of_type(assertions, Unique)
    )


def find_duplicate_values(tables: NamedTables, assertions: Assertions) -> DataFrame:
    """Return the non-null values that violate a single-column uniqueness assertion."""
    return union_all(
        filter_not_null(rule.violations(tables[model], tables), rule.column).select(
            lit(model).alias("model"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("repeated_value"),
            "row_count",
        )
        for model, rule in _iter_rules_of_type(assertions, Unique)
        if len(rule.columns) == 1
    )


def find_invalid_values(tables: NamedTables, assertions: Assertions) -> DataFrame:
    """Return the values that violate an accepted-values assertion, with their ``row_count``."""
    return union_all(
        rule.violations(tables[model], tables).select(
            lit(model).alias("model"), lit(rule.column).alias("column_name"), "*"
        )
        for model, rule in _iter_rules_of_type(assertions, AcceptedValues)
    )


def find_unknown_teams(
    tables: NamedTables, assertions: Assertions, exempt_codes: Sequence[str]
) -> DataFrame:
    """Return team names and codes missing from the team dimension, with their row counts and season ranges."""

    def find_orphan_keys(model: str, rule: Relationship) -> DataFrame:
        if rule.parent_column == "abbreviation":
            rule = dataclasses.replace(rule, exempt=exempt_codes)
        key_stats_df = (
            tables[model]
            .groupBy(rule.column)
            .agg(
                count("*").alias("row_count"),
                F.min("season").alias("first_season"),
                F.max("season").alias("last_season"),
            )
        )
        return rule.violations(key_stats_df, tables).select(
            lit(model).alias("model"), "*"
        )

    return union_all(
        find_orphan_keys(model, rule)
        for model, rule in _iter_rules_of_type(assertions, Relationship)
    )


def league_sizes(dim_teams: DataFrame) -> DataFrame:
    """Compare actual and expected team counts, overall and per league."""
    total_df = EXPECTED_TEAM_COUNT.sizes(dim_teams).withColumn(
        "group_name", lit("dim_teams")
    )
    return union_tagged(
        {"table": total_df, "league": EXPECTED_LEAGUE_SIZES.sizes(dim_teams)}, "scope"
    )
