"""Staging views that standardize column names, normalize IDs and parse values in the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when

from winledger.domain import NO_STATS_ID_PREFIX
from winledger.functions.future_years import parse_future_years
from winledger.functions.numbers import nan_to_null
from winledger.functions.text import (
    clean_player_id,
    has_id_prefix,
    parse_decimal,
    quoted,
)


def is_excluded_id(player_id: Column | str, prefix: str = NO_STATS_ID_PREFIX) -> Column:
    """Return whether the trimmed player ID has the prefix that staging excludes."""
    return has_id_prefix(trim(player_id), prefix)


def exclude_id_prefix(
    df: DataFrame, id_column: str, prefix: str = NO_STATS_ID_PREFIX
) -> DataFrame:
    """Filter out players who cannot have stats. Rows with a null ID are kept so data quality checks can flag them."""
    return df.filter(~is_excluded_id(id_column, prefix))


def _parse_service_time() -> Column:
    return parse_decimal(trim("service_time"))


def stg_payroll_players(payroll_players: DataFrame) -> DataFrame:
    """Stage payroll rows with cleaned IDs, numeric service time and ``future_salaries`` as a map keyed by year."""
    return exclude_id_prefix(payroll_players, "player_id").select(
        clean_player_id("player_id").alias("player_id"),
        col("player").alias("player_name"),
        "team",
        "season",
        "contract_status",
        "contract",
        col("info").alias("contract_notes"),
        _parse_service_time().alias("service_time"),
        *(nan_to_null(name).alias(name) for name in ("age", "salary", "aav")),
        parse_future_years("future_salaries").alias("future_salaries"),
        "source_file",
    )


def unreadable_payroll_values(payroll_players: DataFrame) -> DataFrame:
    """Return one row per service time or future salary value that fails to parse.

    Staging converts these values to null, so they should be fixed at the source.
    """
    parsed_exprs = {
        "service_time": _parse_service_time(),
        "future_salaries": parse_future_years("future_salaries"),
    }
    unparsed_exprs = [
        when(parsed.isNull(), col(name)).alias(name)
        for name, parsed in parsed_exprs.items()
    ]
    id_columns = [
        "source_file",
        "team",
        "season",
        "contract_status",
        "player",
        "player_id",
    ]
    return (
        exclude_id_prefix(payroll_players, "player_id")
        .select(*id_columns, *unparsed_exprs)
        .unpivot(id_columns, list(parsed_exprs), "column_name", "raw_text")
        .filter(col("raw_text").isNotNull())
    )


def stg_payroll_other_payments(payroll_other_payments: DataFrame) -> DataFrame:
    """Stage buyouts, trade subsidies and tax adjustments, with ``future_amounts`` as a map keyed by year."""
    return payroll_other_payments.select(
        "team",
        "season",
        "payment_type",
        col("description").alias("payment_description"),
        nan_to_null("amount").alias("amount"),
        parse_future_years("future_amounts").alias("future_amounts"),
        "source_file",
    )


def stg_payroll_summary(payroll_summary: DataFrame) -> DataFrame:
    """Stage the luxury tax estimate from each workbook."""
    estimate_column = "luxury_tax_payroll_estimate"
    return payroll_summary.select(
        "team",
        "season",
        nan_to_null(estimate_column).alias(estimate_column),
        "source_file",
    )


def _stage_stats(
    stats: DataFrame, dollar_column: str, columns: Sequence[str] | None
) -> DataFrame:
    renames = {
        "idfg": "player_id",
        "name": "player_name",
        dollar_column: "dollar_value_estimate",
    }

    def build_select_expr(name: str, dtype: str) -> str:
        expr = quoted(name)
        if name == "idfg":
            expr = f"cast({expr} as string)"
        elif dtype in ("double", "float"):
            expr = f"nanvl({expr}, null)"
        return f"{expr} as {quoted(renames.get(name, name))}"

    staged_df = stats.selectExpr(
        *(build_select_expr(name, dtype) for name, dtype in stats.dtypes)
    )
    return staged_df if columns is None else staged_df.select(*map(quoted, columns))


def stg_batting(batting: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stage season batting stats with the same join keys as payroll. Select ``columns`` if given, otherwise all."""
    return _stage_stats(batting, "dol", columns)


def stg_pitching(
    pitching: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stage season pitching stats with the same join keys as payroll. Select ``columns`` if given, otherwise all."""
    return _stage_stats(pitching, "dollars", columns)
