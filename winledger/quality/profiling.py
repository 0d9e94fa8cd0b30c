"""Read-only data profiling reports for newly loaded raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnull,
    lit,
    some,
    trim,
    when,
)

from winledger.domain import SALARY_CEILING
from winledger.functions.numbers import (
    deterministic_sum,
    null_to_zero,
    round_to_precision,
)
from winledger.functions.text import has_id_prefix
from winledger.operators.frames import filter_not_null, union_all, union_tagged
from winledger.operators.ordering import (
    ascending,
    descending,
    with_row_number,
    with_ranks,
)
from winledger.operators.wide import (
    explode_column_names,
    unpivot_non_null,
    numeric_columns,
)
from winledger.quality.rules import NamedTables, Unique

NATURAL_KEYS = {
    "payroll_players": ("player_id", "team", "season", "contract_status"),
    "payroll_summary": ("team", "season"),
}


def is_null_or_blank(column: str) -> Column:
    """Return whether a string column is null, empty or only spaces."""
    return isnull(column) | (trim(column) == "")


def _suspect_row_conditions(salary_ceiling: float) -> dict[str, dict[str, Column]]:
    """Return the row conditions counted by the validation report, keyed by table and metric name."""
    key_checks = {
        "null_or_blank_team": is_null_or_blank("team"),
        "null_season": isnull("season"),
    }
    return {
        "payroll_players": {
            **key_checks,
            "null_or_blank_player_id": is_null_or_blank("player_id"),
            "null_or_blank_player_name": is_null_or_blank("player"),
            "null_salary": isnull("salary"),
            "negative_salary_rows": col("salary") < 0,
            "high_salary_rows": col("salary") > salary_ceiling,
            "sa_prefixed_players": has_id_prefix("player_id"),
        },
        "payroll_summary": {
            **key_checks,
            "null_luxury_tax_payroll_estimate": isnull("luxury_tax_payroll_estimate"),
        },
        "payroll_other_payments": {
            **key_checks,
            "null_or_blank_description": is_null_or_blank("description"),
        },
    }


def table_metrics(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Compute the row count, season range and number of rows matching each condition in a single scan."""
    predicates = {"row_count": lit(True), **conditions}
    by_season_df = df.groupBy("season").agg(
        *(count_if(cond).alias(name) for name, cond in predicates.items())
    )
    metrics_df = by_season_df.agg(
        F.min("season").alias("min_season"),
        F.max("season").alias("max_season"),
        count("season").alias("distinct_seasons"),
        *(null_to_zero(F.sum(name)).alias(name) for name in predicates),
    )
    return metrics_df.unpivot([], metrics_df.columns, "metric", "metric_value")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``duplicate_count``."""
    return (
        Unique(",".join(keys))
        .violations(df, {})
        .withColumnRenamed("row_count", "duplicate_count")
    )


def validation_report(
    tables: NamedTables, salary_ceiling: float = SALARY_CEILING
) -> DataFrame:
    """Return one row per raw table and metric: row counts, seasons, missing values, outliers and duplicate keys."""
    conditions = _suspect_row_conditions(salary_ceiling)
    reports = {
        name: table_metrics(df, conditions.get(name, {})) for name, df in tables.items()
    }
    for name in NATURAL_KEYS.keys() & tables.keys():
        dup_count_df = find_duplicate_keys(tables[name], NATURAL_KEYS[name]).agg(
            count("*").alias("metric_value")
        )
        reports[name] = union_all(
            [reports[name], dup_count_df.withColumn("metric", lit("duplicate_keys"))]
        )
    return union_tagged(reports, "table_name")


def season_coverage(tables: NamedTables) -> DataFrame:
    """Count rows, teams and payroll ids without statistics per table and season, to detect incomplete loads."""

    def select_coverage_columns(df: DataFrame) -> DataFrame:
        is_prefixed = (
            has_id_prefix("player_id") if "player_id" in df.columns else lit(None)
        )
        return df.select("season", "team", is_prefixed.cast("long").alias("prefixed"))

    return (
        union_tagged(
            {name: select_coverage_columns(df) for name, df in tables.items()},
            "table_name",
        )
        .groupBy("table_name", "season")
        .agg(
            count("*").alias("row_count"),
            count_distinct("team").alias("teams"),
            F.sum("prefixed").alias("sa_prefixed_players"),
        )
    )


def key_coverage_diff(
    tables: NamedTables, keys: Sequence[str] = ("team", "season")
) -> DataFrame:
    """Return the keys present in only one of two tables, with a ``status`` naming the table that lacks them."""
    first, second = tables
    in_first = col("table_name") == first
    status = when(every(in_first), f"missing_in_{second}").when(
        every(~in_first), f"missing_in_{first}"
    )
    all_keys_df = union_tagged(
        {name: df.select(*keys) for name, df in tables.items()}, "table_name"
    )
    return (
        all_keys_df.groupBy(*keys)
        .agg(status.alias("status"))
        .filter(col("status").isNotNull())
    )


def duplicate_key_report(
    tables: NamedTables, natural_keys: Mapping[str, Sequence[str]] = NATURAL_KEYS
) -> DataFrame:
    """Rank each table's duplicate natural keys, most frequent first. Many duplicates indicate a repeated load."""
    duplicates = {
        name: find_duplicate_keys(tables[name], keys)
        for name, keys in natural_keys.items()
    }
    rank_spec = {"severity_rank": [descending("duplicate_count")]}
    return with_ranks(union_tagged(duplicates, "table_name"), ["table_name"], rank_spec)


def salary_outliers(
    payroll_players: DataFrame, salary_ceiling: float = SALARY_CEILING
) -> DataFrame:
    """Return payroll rows whose salary is negative or above the ceiling, ranked by magnitude within each reason."""
    salary = col("salary")
    outliers_df = payroll_players.filter(
        (salary > salary_ceiling) | (salary < 0)
    ).select(
        when(salary < 0, "negative").otherwise("high").alias("reason"),
        "player",
        "team",
        "season",
        "salary",
        "source_file",
        F.abs(salary).alias("magnitude"),
    )
    return with_ranks(
        outliers_df, ["reason"], {"severity_rank": [descending("magnitude")]}
    ).drop("magnitude")


def rows_per_source_file(tables: NamedTables) -> DataFrame:
    """Count the rows loaded from each workbook, numbered by descending count within each table."""
    files_df = union_tagged(
        {name: df.select("source_file") for name, df in tables.items()}, "table_name"
    )
    counts_df = files_df.groupBy("table_name", "source_file").agg(
        count("*").alias("rows_loaded")
    )
    order = [descending("rows_loaded"), ascending("source_file")]
    return with_row_number(counts_df, ["table_name"], order, "position")


def profile_measures(stats: DataFrame) -> DataFrame:
    """Compute counts, min, max and mean per measure and season, to detect empty, sparse or drifting columns."""
    measures = numeric_columns(stats, except_for=("idfg", "season"))
    summary_df = (
        unpivot_non_null(stats, measures, ["season"])
        .groupBy("season", "column_no")
        .agg(
            count("*").alias("filled"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (deterministic_sum("value") / count("*")).alias("mean_value"),
        )
    )
    all_measures_df = (
        stats.groupBy("season")
        .count()
        .select("season", "count", explode_column_names(measures))
    )
    return all_measures_df.join(summary_df, ["season", "column_no"], "left").select(
        "season",
        "column_name",
        null_to_zero("filled").alias("value_count"),
        (col("count") - null_to_zero("filled")).alias("null_count"),
        "min_value",
        "max_value",
        "mean_value",
    )


def payroll_stats_coverage(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Reconcile staged payroll with statistics, summarizing matched and unmatched players per season."""
    keys = ["player_id", "season"]
    salary_df = filter_not_null(payroll, "player_id").selectExpr(
        *keys, "true as in_payroll", "salary"
    )
    war_dfs = (
        stats.selectExpr(*keys, "false as in_payroll", "war")
        for stats in (batting, pitching)
    )
    coverage = when(every("in_payroll"), "payroll_only").when(
        some("in_payroll"), "matched"
    )
    return (
        union_all([salary_df, *war_dfs])
        .groupBy(*keys)
        .agg(
            coverage.otherwise("stats_only").alias("coverage"),
            F.sum("salary").alias("salary"),
            F.sum(round_to_precision("war")).alias("war"),
        )
        .groupBy("season", "coverage")
        .agg(
            count("*").alias("players"),
            null_to_zero(F.sum("salary")).alias("total_salary"),
            null_to_zero(deterministic_sum("war")).alias("total_war"),
        )
    )
