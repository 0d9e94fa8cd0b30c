"""Helpers to build small xlsx files, and a DOM-based reference reader to compare the library against."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_OFFICE_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{_OFFICE_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{''.join(elements)}</Relationships>"


def make_workbook_from_xml(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    sheet_paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [
        *(("worksheet", sheet_path) for sheet_path in sheet_paths),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_OFFICE_RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(relationships)
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        for sheet_path, rows_xml in zip(sheet_paths, sheets.values()):
            archive.writestr(
                f"xl/{sheet_path}",
                f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook from rows of numbers, strings and None."""

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def build_row_xml(row_no: int, values: list) -> str:
        cells = (
            build_cell_xml(f"{chr(ord('A') + column)}{row_no}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        {
            name: "".join(
                build_row_xml(*numbered_row) for numbered_row in enumerate(rows, 1)
            )
            for name, rows in sheets.items()
        }
    )


def _get_tag_text(element, tag: str) -> str:
    return "".join(
        node.data
        for match in element.getElementsByTagName(tag)
        for node in match.childNodes
    )


def read_grids(content: bytes) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's cell text keyed by (row, column), or None for a corrupt file. Supports columns A-Z only."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = (
        parts["xl/sharedStrings.xml"].getElementsByTagName("si")
        if "xl/sharedStrings.xml" in parts
        else []
    )
    grids = {}
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        grid = grids[sheet.getAttribute("name")] = {}
        for cell in parts[
            "xl/" + targets[sheet.getAttribute("r:id")]
        ].getElementsByTagName("c"):
            column_letter, row = re.fullmatch(
                r"([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            raw_value = _get_tag_text(cell, "v")
            text = (
                _get_tag_text(shared_strings[int(raw_value)], "t")
                if cell.getAttribute("t") == "s"
                else raw_value or _get_tag_text(cell, "t")
            )
            if text:
                grid[int(row), ord(column_letter) - ord("A") + 1] = text
    return grids


def expected_cells(files: list[dict]) -> list[dict]:
    """Return every non-empty cell below the header row in the readable workbooks."""
    return [
        {
            "file_path": file["file_path"],
            "sheet": sheet,
            "row_no": row,
            "column_no": column,
            "heading": grid.get((1, column)),
            "cell_text": text,
        }
        for file in files
        if file["file_path"].endswith(".xlsx")
        for sheet, grid in (read_grids(file["file_bytes"]) or {}).items()
        for (row, column), text in grid.items()
        if row > 1
    ]


def expected_sheet_rows(files: list[dict]) -> list[dict]:
    """Convert the readable workbooks to ``payroll_sheet_rows`` records, keeping the leftmost of duplicate headers."""
    rows = []
    for file in files:
        for sheet, grid in (read_grids(file["file_bytes"]) or {}).items():
            column_by_header = {
                text: column
                for (row, column), text in sorted(grid.items(), reverse=True)
                if row == 1
            }
            for row in sorted({row for row, _ in grid} - {1}):
                cells = [
                    {"heading": text, "cell_text": grid.get((row, column))}
                    for text, column in column_by_header.items()
                ]
                row_key = {
                    "file_path": file["file_path"],
                    "sheet": sheet,
                    "row_no": row,
                }
                rows.append(
                    {**row_key, "cells": cells, "modified_at": file["modified_at"]}
                )
    return rows
