"""Display labels and number formatting for reports."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
)

from winledger.functions.metrics import MILLION
from winledger.functions.numbers import as_column

# Display labels for player types and WAR tiers.
TYPE_LABELS = {"batter": "Batter", "pitcher": "Pitcher", "two_way": "Two-Way"}
TIER_LABELS = {
    "mvp_level": "MVP Level",
    "superstar": "Superstar",
    "all_star": "All-Star",
    "good_player": "Good Player",
    "solid_starter": "Solid Starter",
    "role_player": "Role Player",
    "scrub": "Scrub",
    "replacement_or_worse": "Replacement or Worse",
}


class NumberStyle(NamedTuple):
    """A number format: a decimal pattern, a unit to divide by, and an optional prefix and suffix."""

    pattern: str
    unit: int = 1
    prefix: str = ""
    suffix: str = ""


NUMBER_STYLES = {
    "salary": NumberStyle("0.00", MILLION, "$", "M"),
    "surplus": NumberStyle("0.0", MILLION, "$", "M"),
    "cost": NumberStyle("#,##0", prefix="$"),
    "war": NumberStyle("0.0"),
    "wrc_plus": NumberStyle("0"),
    "era": NumberStyle("0.00"),
    "fip": NumberStyle("0.00"),
}


def format_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its display label, falling back to the code itself."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, code), code)


def format_number(number: Column | str, style: str) -> Column:
    """Format a number using one of ``NUMBER_STYLES``, rounding exact ties to even. Nulls are preserved."""
    pattern, unit, prefix, suffix = NUMBER_STYLES[style]
    formatted = call_function("format_number", as_column(number) / unit, lit(pattern))
    return concat(lit(prefix), formatted, lit(suffix))
