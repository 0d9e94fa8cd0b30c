"""Run a suite of data quality assertions in a single query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from winledger.functions.numbers import null_to_zero
from winledger.operators.frames import literal_dataframe, union_all
from winledger.quality.rules import NamedTables, Rule

Assertions = Mapping[str, Sequence[Rule]]

_ASSERTION_KEYS = ["model", "rule_no"]


def tested_columns(assertions: Assertions) -> set[str]:
    """Return the columns checked by any of the assertions."""
    return {
        column
        for rules in assertions.values()
        for rule in rules
        for column in rule.columns
    }


def _build_count_entries(
    tables: NamedTables, model: str, rules: Sequence[Rule]
) -> DataFrame:
    """Union the observed and expected grouping keys (``witness``) of all rules, scanning the model once."""
    df = tables[model]
    grouping_keys = posexplode(array(*(rule.witness() for rule in rules))).alias(
        "rule_no", "witness"
    )
    entries = [
        df.select(
            grouping_keys,
            lit(1).alias("found"),
            lit(None).cast("long").alias("expected"),
        )
    ]
    for rule_no, rule in enumerate(rules):
        if (expected_df := rule.expectations(df.sparkSession, tables)) is not None:
            entries.append(expected_df.withColumn("rule_no", lit(rule_no)))
    return (
        union_all(entries)
        .filter(col("witness").isNotNull())
        .withColumn("model", lit(model))
    )


def run_assertions(tables: NamedTables, assertions: Assertions) -> DataFrame:
    """Return the number of ``failures`` of each assertion, by ``model``, ``rule`` and ``column_name``.

    Regardless of the number of rules, each model is scanned once and all models share one shuffle of
    pre-aggregated counts. A failing assertion does not affect the others.
    """
    entries_df = union_all(
        _build_count_entries(tables, model, rules)
        for model, rules in assertions.items()
    )
    rules_df = literal_dataframe(
        entries_df.sparkSession,
        [
            (model, rule_no, rule.kind, rule.column)
            for model, rules in assertions.items()
            for rule_no, rule in enumerate(rules)
        ],
        "model string, rule_no int, rule string, column_name string",
    )
    counts_df = entries_df.groupBy(*_ASSERTION_KEYS, "witness").agg(
        count("found").alias("found"), F.max("expected").alias("expected")
    )
    failure_fns = {
        rule.kind: rule.failures for rules in assertions.values() for rule in rules
    }
    failures = coalesce(
        *(
            when(col("rule") == kind, failure_fn(col("found"), col("expected")))
            for kind, failure_fn in failure_fns.items()
        )
    )
    results = counts_df.join(broadcast(rules_df), _ASSERTION_KEYS).select(
        *rules_df.columns, failures.alias("failures")
    )
    return (
        union_all([results, rules_df])
        .groupBy(*rules_df.columns)
        .agg(null_to_zero(F.sum("failures")).alias("failures"))
        .drop("rule_no")
    )


def summarize_by_model(results: DataFrame) -> DataFrame:
    """Summarize assertion results per model: checks run, checks failed, total failures and pass status."""
    failed_checks = count_if(col("failures") > 0)
    return results.groupBy("model").agg(
        count("*").alias("checks"),
        failed_checks.alias("failed_checks"),
        F.sum("failures").alias("failures"),
        (failed_checks == 0).alias("passed"),
    )
