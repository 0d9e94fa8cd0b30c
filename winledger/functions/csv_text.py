"""Parse CSV text stored in a column into lines and fields.

Spark's CSV reader requires one schema for all files and renames duplicate headers, so it cannot read a directory
of leaderboards. Fields may be quoted, with embedded quotes escaped by doubling; lines end in LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LINE_PATTERN = rf'\G((?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|"|\r(?!\n|\z))*+)\r?(?:\n|\z)'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'


def extract_header_line(text: Column) -> Column:
    """Return the header line without its line ending."""
    return regexp_extract(text, _LINE_PATTERN, 1)


def lines(text: Column) -> Column:
    """Split CSV text into lines without line endings, preserving line breaks inside quoted fields."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def fields(line: Column) -> Column:
    """Split a line into fields and unquote them. An empty line yields an empty array."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
        return when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return (
        when(line == "", array().cast("array<string>"))
        .when(line.contains('"'), transform(raw_fields, unquote))
        .otherwise(split(line, ","))
    )
