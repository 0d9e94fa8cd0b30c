"""Extract players, other payments and luxury-tax estimates from sheet rows.

A sheet row has ``file_path``, ``sheet``, ``row_no`` and ``cells``, an array of (heading, cell_text). Each
result has the columns of its raw table and retains ``file_path`` to distinguish between downloads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    col,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from winledger.domain import (
    CONTRACT_STATUSES,
    PAYMENT_SHEETS,
    TAX_ESTIMATE_LINE,
    TAX_ESTIMATE_SHEET,
)
from winledger.functions.file_names import (
    file_name,
    classify_file_name,
    extract_season,
    extract_team,
)
from winledger.functions.future_years import (
    parse_year,
    extract_future_entries,
    future_years_json,
)
from winledger.functions.numbers import null_to_zero
from winledger.functions.text import clean_cell, classify_money_cell, parse_money
from winledger.sources.workbooks import with_team_season

_SOURCE_COLUMNS = ("team", "season", "source_file")

# Maps payroll column names to their headings in the player sheets.
_PLAYER_HEADINGS = {
    "player": "Player",
    "age": "Age",
    "service_time": "Service Time",
    "player_id": "playerId",
    "contract": "Contract",
    "info": "Info",
    "aav": "AAV",
}


def get_cell_text(heading: Column | str) -> Column:
    """Return the cell text for a heading, or null if it is missing. Duplicate headings resolve to the leftmost."""
    return get(
        "cells.cell_text", array_position("cells.heading", heading).cast("int") - 1
    )


def _season_heading() -> Column:
    return col("season").cast("string")


def filter_sheet_rows(
    rows: DataFrame, sheets: Sequence[str], key_heading: str
) -> DataFrame:
    """Return rows from the given sheets with a non-null ``key_heading`` cell, adding the file's team and season.

    Files whose name has no team or season are excluded.
    """
    sheet_rows_df = rows.filter(col("sheet").isin(*sheets)).withColumn(
        "source_file", file_name("file_path")
    )
    valid_df = sheet_rows_df.filter(
        get_cell_text(key_heading).isNotNull()
        & (classify_file_name("source_file") == "ok")
    )
    return valid_df.withColumns(
        {"team": extract_team("source_file"), "season": extract_season("source_file")}
    )


def _with_cells(rows: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Add a column per heading, plus ``this_season`` and ``later`` (future years), looking each up once per row."""
    cell_cols = {name: get_cell_text(heading) for name, heading in headings.items()}
    future_entries = extract_future_entries(
        col("cells.heading"), col("cells.cell_text"), col("season")
    )
    return rows.withColumns(
        {
            **cell_cols,
            "this_season": get_cell_text(_season_heading()),
            "later": future_entries,
        }
    )


def _future_total_columns() -> list[Column]:
    total = aggregate(
        "later", lit(0.0), lambda acc, entry: acc + null_to_zero(entry["amount"])
    )
    return [size("later").alias("future_years"), total.alias("future_total")]


def extract_players(rows: DataFrame) -> DataFrame:
    """Extract one payroll row per listed player, taking the salary from the column for the workbook's season."""
    return _with_cells(
        filter_sheet_rows(rows, CONTRACT_STATUSES, "Player"), _PLAYER_HEADINGS
    ).select(
        "file_path",
        "row_no",
        "player",
        clean_cell("age", "number").alias("age"),
        "service_time",
        "player_id",
        clean_cell("contract", "text").alias("contract"),
        clean_cell("info", "note").alias("info"),
        parse_money("aav").alias("aav"),
        parse_money("this_season").alias("salary"),
        future_years_json(col("later")).alias("future_salaries"),
        col("sheet").alias("contract_status"),
        *_SOURCE_COLUMNS,
        *_future_total_columns(),
    )


def extract_other_payments(rows: DataFrame) -> DataFrame:
    """Extract one row per line item in the two payment sheets."""
    return _with_cells(
        filter_sheet_rows(rows, PAYMENT_SHEETS, "Description"),
        {"description": "Description"},
    ).select(
        "file_path",
        "row_no",
        clean_cell("description", "text").alias("description"),
        parse_money("this_season").alias("amount"),
        future_years_json(col("later")).alias("future_amounts"),
        col("sheet").alias("payment_type"),
        *_SOURCE_COLUMNS,
        *_future_total_columns(),
    )


def extract_summary(rows: DataFrame) -> DataFrame:
    """Extract each workbook's luxury-tax estimate from its first total row, if that has a column for the season."""
    totals_df = filter_sheet_rows(rows, [TAX_ESTIMATE_SHEET], "Description").filter(
        get_cell_text("Description").contains(TAX_ESTIMATE_LINE)
    )
    estimate_struct = struct(
        "row_no",
        array_contains("cells.heading", _season_heading()).alias("has_season"),
        parse_money(get_cell_text(_season_heading())).alias(
            "luxury_tax_payroll_estimate"
        ),
    )
    return (
        totals_df.groupBy("file_path", *_SOURCE_COLUMNS)
        .agg(F.min(estimate_struct).alias("first"))
        .filter(col("first.has_season"))
        .select(
            "file_path",
            "team",
            "season",
            "first.luxury_tax_payroll_estimate",
            "source_file",
        )
    )


# Extractor functions keyed by target raw table name.
TABLE_EXTRACTORS = {
    "payroll_players": extract_players,
    "payroll_other_payments": extract_other_payments,
    "payroll_summary": extract_summary,
}


def extract_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """Extract all three raw payroll tables, keyed by table name."""
    return {
        table_name: extractor(rows)
        for table_name, extractor in TABLE_EXTRACTORS.items()
    }


def profile_money_cells(rows: DataFrame) -> DataFrame:
    """Return each distinct value in the year and AAV columns with its count, parsed amount and classification."""
    is_money = (col("heading") == "AAV") | parse_year("heading").isNotNull()
    return (
        rows.select(inline("cells"))
        .filter(col("cell_text").isNotNull() & is_money)
        .groupBy("cell_text")
        .agg(count("*").alias("cell_count"))
        .withColumns(
            {
                "amount": parse_money("cell_text"),
                "cell_kind": classify_money_cell("cell_text"),
            }
        )
    )


def validate_files(file_results_df: DataFrame) -> DataFrame:
    """Add the team, season and rejection ``reason`` (null if valid) to each decoded file."""
    reason = when(col("status") != "ok", col("status")).when(
        col("error").isNotNull(), "unreadable"
    )
    return with_team_season(file_results_df).withColumn("reason", reason)


def filter_accepted_files(file_results_df: DataFrame) -> DataFrame:
    """Return the readable workbooks whose file names contain a team and a season."""
    accepted_df = validate_files(file_results_df).filter(col("reason").isNull())
    return accepted_df.select("team", "season", "modified_at", "file_path")


def rejected_files(file_results_df: DataFrame) -> DataFrame:
    """Return the rejected workbooks with the reason: ``no_season``, ``no_team`` or ``unreadable``."""
    rejected_df = validate_files(file_results_df).filter(col("reason").isNotNull())
    return rejected_df.select("file_path", "modified_at", "reason", "error")
