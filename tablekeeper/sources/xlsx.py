"""Parse ``.xlsx`` files inside a Spark task, the only step that has no built-in Spark function.

Only cell text and cell types are read here. Column naming, casting and validation are done on DataFrames.
This module is shipped to the executors with the task, so it imports nothing else from this package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from xml.parsers.expat.errors import XML_ERROR_NO_MEMORY, codes

import pyarrow as pa

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
BLOCK_COLUMNS = """
    error string, sheet_count int, sheet_index int, sheet_name string, row_count bigint, header array<string>,
    block int, rows array<struct<row_index: bigint, cells: array<string>, kinds: array<string>>>"""
ROWS_PER_BLOCK = 1_000
_ROWS_PER_BATCH = 20_000
_MAX_COLUMNS = 16_384
# If a file has more cells than this, its rows are read in a second pass instead of being buffered in memory.
_KEPT_CELLS = 200_000

# IDs of the built-in ECMA-376 date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _extract_text(element: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    runs = (
        child.text if _get_local_name(child) == "t" else child.findtext("{*}t")
        for child in element
        if _get_local_name(child) in ("t", "r")
    )
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(filter(None, runs))
    )


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address such as ``AB12``."""
    column_number = 0
    for letter in address.rstrip("0123456789").upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_number - 1


class Workbook:
    """An open ``.xlsx`` file. ``sheets`` lists each sheet's name and zip member path, in tab order."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("").get("officeDocument", "xl/workbook.xml")
        rels = self._links(workbook_path)
        root = fromstring(self.archive.read(workbook_path))
        if _get_local_name(root) != "workbook":
            raise ValueError("not a workbook")
        self.sheets = [
            (
                sheet.get("name"),
                rels[
                    next(value for name, value in sheet.items() if name.endswith("}id"))
                ],
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self.strings = [
            _extract_text(item)
            for item in self._elements(rels.get("sharedStrings"), "si")
        ]
        self.date_styles = {
            style
            for styles in self._elements(rels.get("styles"), "styleSheet")
            for style in _find_date_styles(styles)
        }

    def rows(self, member: str) -> Iterator[tuple[int, list, list]]:
        """Yield the row number, cell texts and cell types of each non-empty row, omitting trailing empty cells."""
        row_number = 0
        for row in self._elements(member, "row"):
            row_number, column_index, cells = int(row.get("r", row_number + 1)), -1, {}
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(namespace + "c"):
                column_index = (
                    _parse_column_index(address)
                    if (address := cell.get("r"))
                    else column_index + 1
                )
                if value := self._value(cell, namespace):
                    cells[column_index] = value
            if cells:
                yield row_number, *zip(
                    *(cells.get(index, (None, None)) for index in range(max(cells) + 1))
                )

    def _value(self, cell: Element, namespace: str) -> tuple[str, str] | None:
        cell_type = cell.get("t")
        raw_value = cell.findtext(namespace + "v")
        inline_string = cell.find(namespace + "is")
        if inline_string is not None:
            return _extract_text(inline_string), TEXT
        if not raw_value or cell_type == "e":
            return None
        if cell_type in ("s", "str"):
            return self.strings[int(raw_value)] if cell_type == "s" else raw_value, TEXT
        if cell_type == "b":
            return str(raw_value in ("1", "true")), BOOLEAN
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds"),
                DATE,
            )
        timestamp = cell.get("s", "0") in self.date_styles and self._moment(
            float(raw_value)
        )
        return (timestamp, DATE) if timestamp else (raw_value, NUMBER)

    def _moment(self, days: float) -> str | None:
        # Excel's 1900 date system wrongly treats 1900 as a leap year, so the epoch shifts at serial day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 31 if 0 <= days < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return None

    def _links(self, member: str) -> dict[str, str]:
        """Return a zip member's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(member)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        rels = {}
        for rel in (
            fromstring(self.archive.read(rels_path))
            if rels_path in self.archive.NameToInfo
            else ()
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type", ""))] = target
        return rels

    def _elements(self, member: str | None, tag: str) -> Iterator[Element]:
        for _, element in iterparse(self.archive.open(member)) if member else ():
            if element.tag.endswith(tag) and _get_local_name(element) == tag:
                yield element
                element.clear()


def _find_date_styles(styles: Element) -> Iterator[str]:
    custom_formats = {
        fmt.get("numFmtId"): fmt.get("formatCode", "")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_id = style.get("numFmtId", "0")
        if format_id in custom_formats:
            if re.search(
                "[ymdhs]",
                _FORMAT_LITERALS.sub("", custom_formats[format_id]),
                re.IGNORECASE,
            ):
                yield str(index)
        elif int(format_id) in _DATE_FORMAT_IDS:
            yield str(index)


def _scan_sheets(
    content: bytes, sheet: int | None, with_rows: bool
) -> list[tuple[dict, Iterable]]:
    """Scan the selected sheets in full to surface parse errors, and return each sheet's block metadata and rows."""
    workbook = Workbook(content)
    if not workbook.sheets:
        raise ValueError("the workbook has no sheet")
    sheets, cell_count = [], 0
    for index, (name, member) in enumerate(workbook.sheets):
        if sheet not in (None, index):
            continue
        header = ()
        buffered_rows = []
        row_count = 0
        column_count = 0
        for row in workbook.rows(member):
            column_count = max(column_count, len(row[1]))
            if row[0] == 1:
                header = row[1]
            elif with_rows:
                row_count = row_count + 1
                cell_count = cell_count + len(row[1])
                if cell_count <= _KEPT_CELLS:
                    buffered_rows.append(row)
        metadata = {
            "sheet_count": len(workbook.sheets),
            "sheet_index": index,
            "sheet_name": name,
            "row_count": row_count,
        }
        metadata["header"] = [*header, *[None] * (column_count - len(header))]
        sheets.append(
            (
                metadata,
                (
                    buffered_rows
                    if len(buffered_rows) == row_count
                    else (row for row in workbook.rows(member) if row[0] != 1)
                ),
            )
        )
    return sheets


def _iter_blocks(sheets: list[tuple[dict, Iterable]]) -> Iterator[dict]:
    for metadata, rows in sheets:
        for block_index, block_rows in enumerate(
            batched(rows, ROWS_PER_BLOCK) if metadata["row_count"] else [()]
        ):
            yield {**metadata, "block": block_index, "rows": list(block_rows)}


def _is_out_of_memory(error: Exception) -> bool:
    if isinstance(error, ParseError):
        return getattr(error, "code", None) == codes[XML_ERROR_NO_MEMORY]
    return isinstance(error, MemoryError)


def unpack(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    sheet: int | None,
    with_rows: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Parse batches of files into batches of sheet blocks. A file with any parse failure yields only an error record.

    Running out of memory does not mean the file is invalid, so it fails the task and the file is retried, not rejected.
    """
    buffered_blocks, batch_size = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            try:
                blocks = _iter_blocks(
                    _scan_sheets(file.pop("content"), sheet, with_rows)
                )
            except Exception as error:
                if _is_out_of_memory(error):
                    raise MemoryError(
                        f"not enough memory to unpack {file.get('path', 'a workbook')}"
                    ) from error
                blocks = [
                    {
                        "block": 0,
                        "row_count": 0,
                        "rows": [],
                        "error": f"{type(error).__name__}: {error}",
                    }
                ]
            for block in blocks:
                buffered_blocks.append({**file, **block})
                batch_size += len(block["rows"]) + 1
                if batch_size >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffered_blocks, schema)
                    buffered_blocks, batch_size = [], 0
    if buffered_blocks:
        yield pa.RecordBatch.from_pylist(buffered_blocks, schema)
