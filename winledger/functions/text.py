"""Parse and normalize numbers, monetary amounts, IDs and names from manually entered text."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    left,
    length,
    lit,
    lower,
    nullif,
    parse_json,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from winledger.domain import NO_STATS_ID_PREFIX, STATUS_LABELS
from winledger.functions.numbers import as_column

# Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Strict numeric formats. Spark's cast also accepts '12d', 'nan' and hexadecimal.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array. Using a single literal avoids hundreds of JVM calls for a long list."""
    return parse_json(lit(json.dumps(list(values)))).cast("array<string>")


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips ASCII spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def _to_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def is_decimal_string(text: Column) -> Column:
    return text.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string with optional sign and exponent as a double; null if invalid or not finite."""
    text = as_column(text)
    return when(is_decimal_string(text), _to_finite_double(text))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type``; null if it is empty or, for numeric types, not a valid number."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return parse_decimal(text).try_cast(data_type)
    return when(text != "", text.try_cast(data_type))


def parse_money(text: Column | str) -> Column:
    """Parse a monetary amount such as ``$1,250,000``; null for labels, blanks and invalid values."""
    return parse_decimal(trim_space(replace(replace(text, lit("$")), lit(","))))


def classify_money_cell(text: Column | str) -> Column:
    """Classify a money cell as an ``amount``, a ``blank``, a status ``label`` or ``junk``."""
    trimmed = trim_space(text)
    return (
        when(parse_money(text).isNotNull(), "amount")
        .when(trimmed == "", "blank")
        .when(trimmed.isin(*STATUS_LABELS), "label")
        .otherwise("junk")
    )


def clean_cell(text: Column | str, cell_type: str) -> Column:
    """Trim a cell and parse it as ``text``, a ``number`` or a ``note``. A note of 'nan' becomes null."""
    trimmed = trim_space(text)
    if cell_type == "text":
        return trimmed
    if cell_type == "number":
        return parse_decimal(trimmed)
    if cell_type == "note":
        return nullif(trimmed, lit("nan"))
    raise ValueError(f"Unknown kind of cell: {cell_type!r}")


def clean_player_id(text: Column | str) -> Column:
    """Normalize an ID for joins across sources: trim it and strip a spreadsheet's '.0' suffix; null if empty."""
    trimmed = trim(text)
    normalized = when(
        trimmed.endswith(".0"), left(trimmed, length(trimmed) - 2)
    ).otherwise(trimmed)
    return nullif(normalized, lit(""))


def has_id_prefix(text: Column | str, prefix: str = NO_STATS_ID_PREFIX) -> Column:
    """Check whether an ID starts with ``prefix``, ignoring case; false for a null ID."""
    return lower(substring(text, 1, len(prefix))).eqNullSafe(prefix.lower())


def name_key(name: Column | str) -> Column:
    """Normalize a name for matching: lowercase it, trim it and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
