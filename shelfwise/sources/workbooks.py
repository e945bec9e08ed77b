"""Reads stock workbooks (.xlsx and .xlsb) from a binary column into sheet lines.

Each workbook is decoded by the task that holds it, a sheet row at a time, so
neither the whole file nor its lines ever pass through the Spark driver. Which
of the two formats a file has is told by its content: both are zip archives, and
the archive names its main part.

A sheet is read twice: first for the area that has values, which also finds
damaged files before any of their lines is given out, then for the lines.
"""

from __future__ import annotations

import io
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from itertools import islice
from posixpath import dirname, join, normpath
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text
from shelfwise.session import materialise

# Which sheet holds the stock, by layout. Sheets come in the order of their tabs.
STOCK_SHEET: dict[str, Callable[[str, int], bool]] = {
    "A": lambda name, tab: name == "Sheet1",
    "B": lambda name, tab: name.strip() == "Store_SOH",
    "C": lambda name, tab: tab == 0,
}

Row = tuple[int, list[tuple[int, str]]]  # row and (column, text) of its cells, from 0

_DAMAGED = (
    zipfile.BadZipFile, zlib.error, ElementTree.ParseError, struct.error, EOFError,
    LookupError, ValueError, TypeError, AttributeError, StopIteration,  # parts or references that are missing or wrong
    NotImplementedError, RuntimeError,  # unknown compression, encrypted
)


class Workbook:
    """The sheets of one workbook file."""

    def __init__(self, content: bytes):
        self.parts = zipfile.ZipFile(io.BytesIO(content))
        main = next(target for kind, target in self._related("").values() if kind == "officeDocument")
        self.binary = main.endswith(".bin")
        self.related = self._related(main)
        self.sheets = self._binary_sheets(main) if self.binary else self._xml_sheets(main)

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Kind and path of the parts that a part refers to, by reference."""
        folder, name = dirname(part), part.rpartition("/")[2]
        found = ElementTree.fromstring(self.parts.read(join(folder, "_rels", f"{name}.rels")))
        place = lambda target: normpath(join("/", folder, target)).lstrip("/")
        return {r.get("Id"): (r.get("Type").rpartition("/")[2], place(r.get("Target"))) for r in found}

    def _xml_sheets(self, main: str) -> list[tuple[str, str]]:
        found = _named(ElementTree.fromstring(self.parts.read(main)).iter(), "sheet")
        reference = lambda s: next(v for k, v in s.items() if k.endswith("}id"))
        return [(s.get("name"), self.related[reference(s)][1]) for s in found]

    def _binary_sheets(self, main: str) -> list[tuple[str, str]]:
        sheets = []
        for kind, data in self._records(main):
            if kind == 156:  # a sheet: state, number, reference, name
                reference, end = _wide(data, 8)
                sheets.append((_wide(data, end)[0], self.related[reference][1]))
        return sheets

    def stock_sheet(self, layout: str) -> str | None:
        """The part that holds the stock sheet of a layout."""
        wanted = STOCK_SHEET.get(layout, lambda name, tab: False)
        return next((part for tab, (name, part) in enumerate(self.sheets) if wanted(name, tab)), None)

    def shared_texts(self) -> list[str]:
        part = next((target for kind, target in self.related.values() if kind == "sharedStrings"), None)
        if part is None:
            return []
        if self.binary:
            return [_wide(data, 1)[0] for kind, data in self._records(part) if kind == 19]
        with self.parts.open(part) as file:
            return [_text(item) for item in _elements(file, "si")]

    def rows(self, sheet: str, shared: list[str]) -> Iterator[Row]:
        """The rows of a sheet that have values."""
        found = self._binary_rows(sheet, shared) if self.binary else self._xml_rows(sheet, shared)
        for row, cells in found:
            if cells := [(column, text) for column, text in cells if text]:
                yield row, cells

    def _xml_rows(self, sheet: str, shared: list[str]) -> Iterator[Row]:
        at = -1
        with self.parts.open(sheet) as file:
            for row in _elements(file, "row"):
                at = int(row.get("r", at + 2)) - 1
                cells, column = [], -1
                for cell in row:
                    place = cell.get("r")
                    column = _column(place) if place else column + 1
                    cells.append((column, _cell_text(cell, shared)))
                yield at, cells

    def _binary_rows(self, sheet: str, shared: list[str]) -> Iterator[Row]:
        at, cells = -1, []
        for kind, data in self._records(sheet):
            if kind == 0:
                yield at, cells
                at, cells = int.from_bytes(data[:4], "little"), []
            elif kind in _CELLS:
                cells.append((int.from_bytes(data[:4], "little"), _CELLS[kind](data, shared)))
        yield at, cells

    def _records(self, part: str) -> Iterator[tuple[int, bytes]]:
        """(kind, data) of a binary part. Kind and size are numbers of seven bits
        a byte, the top bit set on all bytes but the last."""
        with self.parts.open(part) as file:

            def number() -> int:
                value = shift = 0
                while True:
                    byte = file.read(1)[0]
                    value |= (byte & 127) << shift
                    shift += 7
                    if byte < 128:
                        return value

            while file.peek(1):
                kind, size = number(), number()
                data = file.read(size)
                if len(data) < size:
                    raise EOFError(part)
                yield kind, data


def _named(elements: Iterable[ElementTree.Element], name: str) -> Iterator[ElementTree.Element]:
    return (e for e in elements if e.tag.rpartition("}")[2] == name)


def _elements(file: io.BufferedIOBase, name: str) -> Iterator[ElementTree.Element]:
    """The elements of that name, each dropped when the next one is asked for."""
    events = ElementTree.iterparse(file, ("start", "end"))
    parents = []
    for event, element in events:
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag.rpartition("}")[2] == name:
            yield element
            parents[-1].remove(element)


def _text(item: ElementTree.Element) -> str:
    """A text with all its runs, without reading aids."""
    runs = [item, *_named(item, "r")]
    return "".join(t.text or "" for run in runs for t in _named(run, "t"))


def _column(place: str) -> int:
    """'B7' is in column 1."""
    column = 0
    for letter in place.rstrip("0123456789").upper():
        column = column * 26 + ord(letter) - 64
    return column - 1


def number_text(value: float) -> str:
    """The shortest decimal text that reads back as the same number."""
    text = repr(value)
    if "e" in text and math.isfinite(value):
        text = format(Decimal(text), "f")
    return text.removesuffix(".0")


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text(item) for item in _named(cell, "is"))
    value = next((v.text for v in _named(cell, "v")), None)
    if not value or kind in ("str", "e", "d"):
        return value
    if kind == "s":
        return shared[int(value)]
    return ("FALSE", "TRUE")[int(value)] if kind == "b" else number_text(float(value))


def _wide(data: bytes, at: int) -> tuple[str, int]:
    """A text of two-byte units after their number, and where it ends."""
    size = int.from_bytes(data[at : at + 4], "little")
    size = 0 if size == 0xFFFFFFFF else size
    end = at + 4 + 2 * size
    if end > len(data):
        raise EOFError
    return data[at + 4 : end].decode("utf-16-le"), end


def _packed(data: bytes) -> float:
    """A number in 30 bits: a whole one, or the top of a float; bit 0 says that it
    was multiplied by 100, bit 1 that it is whole."""
    (bits,) = struct.unpack_from("<i", data, 8)
    value = bits >> 2 if bits & 2 else struct.unpack("<d", struct.pack("<q", (bits & ~3) << 32))[0]
    return float(value / 100 if bits & 1 else value)


_ERRORS = {0: "#NULL!", 7: "#DIV/0!", 15: "#VALUE!", 23: "#REF!", 29: "#NAME?", 36: "#NUM!", 42: "#N/A", 43: "#GETTING_DATA"}
_real = lambda data, shared: number_text(struct.unpack_from("<d", data, 8)[0])
_error = lambda data, shared: _ERRORS[data[8]]
_truth = lambda data, shared: "TRUE" if data[8] else "FALSE"
_own = lambda data, shared: _wide(data, 8)[0]
# Kinds of binary cell records; formulas hold their last result.
_CELLS: dict[int, Callable[[bytes, list[str]], str]] = {
    2: lambda data, shared: number_text(_packed(data)),
    3: _error, 4: _truth, 5: _real, 6: _own,
    7: lambda data, shared: shared[int.from_bytes(data[8:12], "little")],
    8: _own, 9: _real, 10: _truth, 11: _error,
    62: lambda data, shared: _wide(data, 9)[0],
}


def sheet_lines(content: bytes, layout: str) -> Iterator[list[str | None]]:
    """The lines of a workbook's stock sheet, gaps included, from its first to its
    last row and column with a value. If it has none or is damaged, this raises
    before the first line."""
    book = Workbook(content)
    sheet = book.stock_sheet(layout)
    if sheet is None:
        raise _Missing("no_sheet")
    shared = book.shared_texts()
    left, right = math.inf, -1
    for _, cells in book.rows(sheet, shared):
        columns = [column for column, _ in cells]
        left, right = min(left, *columns), max(right, *columns)
    if right < 0:
        raise _Missing("no_values")

    def lines() -> Iterator[list[str | None]]:
        following = None
        for row, cells in book.rows(sheet, shared):
            for _ in range(row - following if following is not None else 0):
                yield [None] * (right - left + 1)
            line: list[str | None] = [None] * (right - left + 1)
            for column, text in cells:
                line[column - left] = text
            yield line
            following = row + 1

    return lines()


class _Missing(LookupError):
    """A sound workbook without stock lines."""


_DECODED = "file_id long, row_no int, cells array<string>, problem string"


def _decode(batches: Iterator[pd.DataFrame], lines_at_once: int = 5000) -> Iterator[pd.DataFrame]:
    names = ["file_id", "row_no", "cells", "problem"]
    for batch in batches:
        for file_id, layout, content in zip(batch["file_id"], batch["layout"], batch["content"]):
            try:
                lines = enumerate(sheet_lines(content, layout))
            except _Missing as missing:
                yield pd.DataFrame([(file_id, None, None, str(missing))], columns=names)
            except _DAMAGED:
                yield pd.DataFrame([(file_id, None, None, "unreadable")], columns=names)
            else:
                while part := list(islice(lines, lines_at_once)):
                    yield pd.DataFrame([(file_id, n, cells, None) for n, cells in part], columns=names)


def decode_workbooks(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all workbooks (file_id, layout, content), and the workbooks
    that have none.

    Lines are (file_id, row_no, cells): row 0 is the header, whose names are
    trimmed, then come all rows down to the last one with a value. The second
    table is (file_id, problem): 'unreadable', 'no_sheet' or 'no_values'.

    Workbooks are dealt out one by one, as a few large files may hold most of the
    lines. They are decoded once and written to the session's shared folder.
    """
    tasks = int(workbooks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = workbooks.select("file_id", "layout", "content").repartition(tasks, "file_id")
    decoded = materialise(dealt.mapInPandas(_decode, _DECODED), "workbooks")
    header = F.when(F.col("row_no") == 0, F.transform("cells", clean_text)).otherwise(F.col("cells"))
    lines = decoded.where("problem is null").select("file_id", "row_no", header.alias("cells"))
    return lines, decoded.where("problem is not null").select("file_id", "problem")
