"""Team and season of a payroll workbook, which only its name tells, as in ``Tin Geese-2024.xlsx``."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, regexp_extract, substring_index, when

from winledger.functions.numbers import as_column

WORKBOOK_SUFFIX = ".xlsx"
_YEAR_PATTERN = "20[0-9]{2}"


def file_name(path: Column | str) -> Column:
    """Return the base name of a path."""
    return substring_index(path, "/", -1)


def extract_team(name: Column | str) -> Column:
    """Return the part of a workbook's file name before the first '-' or '_', or the whole stem if it has neither."""
    stem = left(name, length(name) - len(WORKBOOK_SUFFIX))
    return substring_index(substring_index(stem, "-", 1), "_", 1)


def extract_season(name: Column | str) -> Column:
    """Return the first year from 2000 to 2099 in a file name, or null if there is none."""
    return regexp_extract(name, _YEAR_PATTERN, 0).try_cast("int")


def classify_file_name(name: Column | str) -> Column:
    """Classify a file name as ``ok``, ``ignored`` (not a workbook), ``no_season`` or ``no_team``."""
    name = as_column(name)
    return (
        when(~name.endswith(WORKBOOK_SUFFIX), "ignored")
        .when(~name.rlike(_YEAR_PATTERN), "no_season")
        .when(name.startswith("-") | name.startswith("_"), "no_team")
        .otherwise("ok")
    )


def parse_file_name_columns(name: Column | str) -> dict[str, Column]:
    """Return the ``status``, ``team`` and ``season`` columns. Team and season are null unless the status is ``ok``."""
    status = classify_file_name(name)
    is_valid = status == "ok"
    team = when(is_valid, extract_team(name))
    season = when(is_valid, extract_season(name))
    return {"status": status, "team": team, "season": season}
