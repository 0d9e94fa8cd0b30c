"""Parse cell text from an xlsx file, which is a zip archive of XML documents."""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading a corrupt, encrypted or non-xlsx file.
XLSX_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHAR_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_MAX_IN_MEMORY_PART_BYTES = 256 << 10


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the elements with the given tag. Small parts are parsed in memory for speed; large ones are streamed."""
    if archive.getinfo(part).file_size <= _MAX_IN_MEMORY_PART_BYTES:
        root = ElementTree.fromstring(archive.read(part))
        namespace = root.tag[: root.tag.rfind("}") + 1]
        yield from root.iter(namespace + tag)
        return
    with archive.open(part) as document:
        for _, element in ElementTree.iterparse(document):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the target paths of a part's relationships of the given type, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        )[1:]
        for rel in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
        if rel.attrib["Type"].endswith(rel_type)
    }


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_rich_text(element: Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    return "".join(
        (
            _parse_rich_text(child)
            if child.tag.endswith("}r")
            else _unescape_text(child.text or "")
        )
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)]
                if cell.get("t") == "s"
                else _unescape_text(child.text)
            )
    return None


def _parse_column_number(cell_address: str) -> int:
    column_no = 0
    for letter in cell_address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def read_rows(
    content: bytes, sheets: Collection[str] | None
) -> Iterator[tuple[str, int, dict[int, str]]]:
    """Yield the sheet name, row number and cell text by column number for each non-empty row.

    Numbers are returned as their raw stored text, and formulas as their cached result.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = _get_related_parts(archive, "", "/officeDocument").values()
        sheet_parts = _get_related_parts(archive, workbook_part, "sheet")
        shared_strings = [
            _parse_rich_text(item)
            for part in _get_related_parts(
                archive, workbook_part, "/sharedStrings"
            ).values()
            for item in _iter_elements(archive, part, "si")
        ]
        for sheet_element in _iter_elements(archive, workbook_part, "sheet"):
            sheet_name = _unescape_text(sheet_element.attrib["name"])
            if sheets is not None and sheet_name not in sheets:
                continue
            (rel_id,) = (
                value
                for key, value in sheet_element.attrib.items()
                if key.endswith("}id")
            )
            row_no = 0
            for row in _iter_elements(archive, sheet_parts[rel_id], "row"):
                row_no, column_no, cell_texts = int(row.get("r", row_no + 1)), 0, {}
                for cell in row:
                    column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                    if text := _parse_cell_text(cell, shared_strings):
                        cell_texts[column_no] = text
                if cell_texts:
                    yield sheet_name, row_no, cell_texts
