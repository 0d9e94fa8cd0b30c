"""Serialize future contract years from sheet cells to JSON, and parse that JSON into a typed map."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from winledger.domain import CONTRACT_YEARS, STATUS_LABELS
from winledger.functions.numbers import as_column
from winledger.functions.text import parse_money, string_array_literal, trim_space

# Matches everything up to the next NaN outside a JSON string.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_YEAR_PATTERN = r"\A[0-9]{4}\z"


def parse_year(text: Column | str) -> Column:
    """Parse a header or key of exactly four ASCII digits as a year, or return null."""
    text = as_column(text)
    return when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def extract_future_entries(headers: Column, cells: Column, season: Column) -> Column:
    """Return a sheet row's non-empty cells for years after ``season`` as (year, text, amount), sorted by year."""
    years = F.filter(
        array_intersect(string_array_literal(map(str, CONTRACT_YEARS)), headers),
        lambda year: year > season,
    )

    def build_entry(year: Column) -> Column:
        text = get(cells, array_position(headers, year).cast("int") - 1)
        return struct(year.alias("year"), trim_space(text).alias("text"))

    non_empty = F.filter(
        transform(years, build_entry), lambda entry: entry["text"] != ""
    )
    return transform(
        non_empty, lambda entry: entry.withField("amount", parse_money(entry["text"]))
    )


def future_years_json(entries: Column) -> Column:
    """Serialize ``extract_future_entries`` output as a JSON object of year to amount or label; null if empty."""

    def serialize_entry(entry: Column) -> Column:
        text = entry["text"]
        # Nearly all strings are known labels, which need no escaping and can skip the JSON writer.
        label = when(text.isin(*STATUS_LABELS), concat(lit('"'), text, lit('"')))
        value = coalesce(
            entry["amount"].cast("string"), label, to_json(text.cast("variant"))
        )
        return concat(lit('"'), entry["year"], lit('": '), value)

    members = array_join(transform(entries, serialize_entry), ", ")
    return when(size(entries) > 0, concat(lit("{"), members, lit("}")))


def json_to_variant(text: Column | str) -> Column:
    """Parse JSON into a variant, or return null if it is invalid. An unquoted NaN, as pandas writes, becomes null."""
    text = as_column(text)
    sanitized = when(
        text.contains("NaN"), regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    ).otherwise(text)
    # The parser stops after the first value, so wrap the input in an object ending in a hash-derived sentinel key.
    # Trailing content then causes a parse error, adds an extra key, or stops the parser before the sentinel.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(
        concat(lit('{"value":'), sanitized, lit(',"'), sentinel, lit('":0}'))
    )
    wrappers = array(try_variant_get(wrapped, "$", "map<string,variant>"))
    valid = F.filter(
        wrappers,
        lambda wrapper: (size(wrapper) == 2)
        & array_contains(map_keys(wrapper), sentinel),
    )
    return get(valid, 0)["value"]


def parse_future_years(text: Column | str) -> Column:
    """Parse a JSON object into a map of year to (amount, label), or return null if the input is not a JSON object.

    JSON numbers become amounts and JSON strings become labels, even numeric strings. Null values are dropped.
    """

    def build_entry(amount: Column, label: Column) -> Column:
        return struct(
            amount.try_cast("double").alias("amount"),
            label.try_cast("string").alias("label"),
        )

    def parse_value(_: Column, value: Column) -> Column:
        value_type = schema_of_variant(value)
        null = lit(None)
        amount = when(value_type != "BOOLEAN", value)
        return when(value_type == "STRING", build_entry(null, value)).otherwise(
            build_entry(amount, null)
        )

    members = try_variant_get(json_to_variant(text), "$", "map<string,variant>")
    non_null = map_filter(
        members, lambda _, value: value.isNotNull() & ~is_variant_null(value)
    )
    return transform_values(non_null, parse_value)
