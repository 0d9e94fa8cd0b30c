"""Reference leaderboard parser built on Python's csv module, used to verify the library's output."""

import csv
import io
import itertools
import math
import re

import pyarrow as pa

from tests.support.tables import SCHEMAS
from winledger.domain import VOLUME_COLUMN
from winledger.functions.headers import COLUMN_RENAMES

_HEADER_TRANSLATION = str.maketrans(
    {"%": " pct", "+": " plus", "/": " per ", "-": " ", "_": " ", "(": None, ")": None}
)
_SIGN_PREFIXES = {"-": "minus ", "+": "plus "}


def parse_csv_rows(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=""))) or [[]]


def expected_column_names(headers: list[str], kind: str) -> list[str]:
    unique_names = []
    for header in map(str.strip, map(str.lower, headers)):
        normalized = (
            _SIGN_PREFIXES.get(header[:1], header[:1]) + header[1:]
        ).translate(_HEADER_TRANSLATION)
        name = "_".join(filter(None, normalized.split(" ")))
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return [COLUMN_RENAMES.get(kind, {}).get(name, name) for name in unique_names]


def _cast_field(text: str, data_type: pa.DataType):
    if pa.types.is_integer(data_type):
        is_valid_int = re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2 ** (
            data_type.bit_width - 1
        )
        return int(text) if is_valid_int else None
    if pa.types.is_floating(data_type):
        is_numeric = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text) if is_numeric and math.isfinite(float(text)) else None
    return text or None


def parse_valid_rows(exports: list[dict], kind: str) -> list[tuple[tuple, dict]]:
    """Return ((modified_at, file_path, row index), row) for each row with an ID, a valid season and playing time."""
    valid_rows = []
    for export in (export for export in exports if export["kind"] == kind):
        header, *records = parse_csv_rows(export["csv_text"])
        column_names = expected_column_names(header, kind)
        for row_index, record in enumerate(records):
            raw_values = dict(
                reversed(list(zip(column_names, record + [""] * len(column_names))))
            )
            row = {
                field.name: _cast_field(raw_values.get(field.name, ""), field.type)
                for field in SCHEMAS[kind]
            }
            if (
                row["idfg"] is not None
                and row["season"] in range(2021, 2026)
                and (row[VOLUME_COLUMN[kind]] or 0) >= 1
            ):
                valid_rows.append(
                    ((export["modified_at"], export["file_path"], row_index), row)
                )
    return valid_rows
