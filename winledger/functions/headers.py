"""Leaderboard headers such as ``K/9+`` or ``O-Swing% (sc)`` turned into column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from winledger.functions.text import trim_space

# (pattern, replacement) pairs, applied in order to the lowercased header.
_HEADER_REPLACEMENTS = (
    (r"\A-", "minus_"),
    (r"\A\+", "plus_"),
    ("%", "_pct"),
    (r"\+", "_plus"),
    ("/", "_per_"),
    ("[()]", ""),
    ("[-_ ]+", "_"),
    (r"\A_|_\z", ""),
)

# Overrides for names that would start with a digit or be a keyword, and for the second of two headers
# that normalize to the same name, such as 'ERA-' after 'ERA'.
COLUMN_RENAMES = {
    "batting": {"1b": "singles", "2b": "doubles", "3b": "triples", "def": "def_runs"},
    "pitching": {
        "fb_pct_2": "fb_pct_pitch",
        "era_2": "era_minus",
        "fip_2": "fip_minus",
        "xfip_2": "xfip_minus",
        "k_per_9_2": "k_per_9_minus",
        "bb_per_9_2": "bb_per_9_minus",
        "h_per_9_2": "h_per_9_minus",
        "hr_per_9_2": "hr_per_9_minus",
        "rs_per_9_2": "rs_per_9_minus",
    },
}

INVALID_CHARACTER_PATTERN = "[^a-z0-9_]"


def clean_header(header: Column) -> Column:
    """Convert a header to snake case, spelling out its symbols."""
    name = trim_space(lower(header))
    for pattern, replacement in _HEADER_REPLACEMENTS:
        name = regexp_replace(name, pattern, replacement)
    return name


def dedupe_column_names(names: Column) -> Column:
    """Make an array of names unique, giving duplicates the first unused suffix (_2, _3, ...) from left to right."""

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(acc) + 2)
        candidates = transform(
            suffixes, lambda suffix: concat(name, lit("_"), suffix.cast("string"))
        )
        unique_name = when(
            array_contains(acc, name), array_except(candidates, acc)[0]
        ).otherwise(name)
        return concat(acc, array(unique_name))

    return aggregate(names, array().cast("array<string>"), append_unique)


def rename_columns(names: Column, renames: Mapping[str, str]) -> Column:
    """Apply ``renames`` to an array of names, leaving unmapped names unchanged."""
    lookup = create_map(*(lit(name) for pair in renames.items() for name in pair))
    return transform(names, lambda name: coalesce(try_element_at(lookup, name), name))


def column_names(headers: Column, stats_kind: Column) -> Column:
    """Convert the array of raw headers from a ``batting`` or ``pitching`` file into column names."""
    names = dedupe_column_names(transform(headers, clean_header))
    cases = [
        when(stats_kind == kind, rename_columns(names, renames))
        for kind, renames in COLUMN_RENAMES.items()
    ]
    return coalesce(*cases, names)
