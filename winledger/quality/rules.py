"""Data quality rule types.

Each rule lists its ``violations`` for inspection; an empty result means it passed. Each rule can also be
evaluated as a grouped count, which lets a suite count the failures of all rules in one scan per table:
``witness`` maps a row to an optional string grouping key, rows are counted per key, and ``failures``
derives a key's failure count from its ``found`` and ``expected`` counts.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from winledger.operators.frames import literal_dataframe, union_all
from winledger.operators.sizing import count_rows_by_key

NamedTables = Mapping[str, DataFrame]

_EXPECTATIONS_SCHEMA = "witness string, expected long"


class Rule(ABC):
    """Base class for an assertion on a single table. ``tables`` holds any other tables that it references."""

    kind: ClassVar[str]
    column: str

    @property
    def columns(self) -> list[str]:
        """The columns that the rule checks."""
        return self.column.split(",")

    @abstractmethod
    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        """Return the violations of this rule in ``df``."""

    @abstractmethod
    def witness(self) -> Column:
        """Return the string grouping key that a row is counted under, or null to skip the row."""

    def expectations(
        self, spark: SparkSession, tables: NamedTables
    ) -> DataFrame | None:
        """Return the expected grouping keys with their ``expected`` counts, or None if the rule has none."""
        return None

    @staticmethod
    @abstractmethod
    def failures(found: Column, expected: Column) -> Column:
        """Return the failure count for one grouping key."""


@dataclass(frozen=True)
class NotNull(Rule):
    """Require a column to be non-null. Each null row counts as one failure."""

    kind = "not_null"
    column: str

    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        return df.filter(isnull(self.column))

    def witness(self) -> Column:
        return when(isnull(self.column), self.column)

    @staticmethod
    def failures(found: Column, expected: Column) -> Column:
        return found


@dataclass(frozen=True)
class Unique(Rule):
    """Require a key of one or more comma-separated columns to be unique. Nulls compare as equal."""

    kind = "unique"
    column: str

    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        return count_rows_by_key(df, self.columns).filter(col("row_count") > 1)

    def witness(self) -> Column:
        return to_json(struct(*self.columns))

    @staticmethod
    def failures(found: Column, expected: Column) -> Column:
        return (found > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Require non-null values to be in ``values``. Each distinct invalid value counts as one failure."""

    kind = "accepted_values"
    column: str
    values: Sequence

    def _is_bad(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        bad_value = col(self.column).cast("string").alias("bad_value")
        return (
            df.filter(self._is_bad())
            .groupBy(bad_value)
            .agg(count("*").alias("row_count"))
        )

    def witness(self) -> Column:
        return when(self._is_bad(), col(self.column).cast("string"))

    @staticmethod
    def failures(found: Column, expected: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(Rule):
    """Require non-null, non-exempt foreign keys to exist in a parent table. Each orphan row counts as one failure."""

    kind = "relationship"
    column: str
    parent: str
    parent_column: str
    exempt: Sequence[str] = ()

    def _needs_parent(self) -> Column:
        value = col(self.column)
        return ~value.isin(*self.exempt) if self.exempt else value.isNotNull()

    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            col(self.parent_column).alias(self.column)
        )
        return df.filter(self._needs_parent()).join(
            parent_keys_df, self.column, "left_anti"
        )

    def witness(self) -> Column:
        return when(self._needs_parent(), col(self.column).cast("string"))

    def expectations(self, spark: SparkSession, tables: NamedTables) -> DataFrame:
        parent_key = col(self.parent_column).cast("string")
        return tables[self.parent].select(
            parent_key.alias("witness"), lit(1).alias("expected")
        )

    @staticmethod
    def failures(found: Column, expected: Column) -> Column:
        return when(expected.isNull(), found)


class _SizeRule(Rule):
    """Base class for rules that require exactly the expected groups, each with its expected row count."""

    def sizes(self, df: DataFrame) -> DataFrame:
        """Return the actual count, expected count and ``outcome`` of each observed or expected group."""
        counts_df = df.groupBy(self.witness().alias("witness")).agg(
            count("*").alias("found")
        )
        found = coalesce(F.sum("found"), lit(0))
        expected = F.max("expected")
        outcome = (
            when(expected.isNull(), "unexpected")
            .when(found == expected, "ok")
            .when(found == 0, "missing")
            .otherwise("wrong_size")
        )
        return (
            union_all([counts_df, self.expectations(df.sparkSession, {})])
            .groupBy(col("witness").alias("group_name"))
            .agg(
                found.alias("actual_count"),
                lit(self.size).cast("long").alias("expected_count"),
                outcome.alias("outcome"),
            )
        )

    def violations(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        return self.sizes(df).filter(col("outcome") != "ok")

    @staticmethod
    def failures(found: Column, expected: Column) -> Column:
        return (~found.eqNullSafe(expected)).cast("long")


@dataclass(frozen=True)
class RowCount(_SizeRule):
    """Require the table to have exactly ``size`` rows."""

    kind = "row_count"
    column = "*"
    size: int

    def witness(self) -> Column:
        return lit(self.column)

    def expectations(self, spark: SparkSession, tables: NamedTables) -> DataFrame:
        return literal_dataframe(
            spark, [(self.column, self.size)], _EXPECTATIONS_SCHEMA
        )


@dataclass(frozen=True)
class GroupCounts(_SizeRule):
    """Require exactly ``groups`` in a column, with ``size`` rows each. Each mismatched group counts as one failure."""

    kind = "group_counts"
    column: str
    groups: Sequence[str]
    size: int

    def witness(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit("(null)"))

    def expectations(self, spark: SparkSession, tables: NamedTables) -> DataFrame:
        return literal_dataframe(
            spark, [(group, self.size) for group in self.groups], _EXPECTATIONS_SCHEMA
        )
