"""Spreadsheet workbooks (.xlsx) as rows of cell texts, read inside Spark tasks.

Input is a DataFrame of files, ``(path, content)`` – the shape produced by
``spark.read.format("binaryFile")`` or a table of stored files. Each task opens
its own files with ``zipfile`` and streams every sheet with ``iterparse``; nothing
is collected on the driver and a workbook is read by exactly one task. A sheet
whose XML is broken yields an error row and the other sheets go on; a file that
is not a workbook yields one error row for the book.

Cell text follows what a spreadsheet shows when exported: strings as stored,
numbers as written in the file, booleans ``True``/``False``, date-styled numbers
as ``yyyy-mm-dd`` (1900 or 1904 date system), errors as their code, and formulas
either as ``=`` plus their text or as their cached value.
"""

from __future__ import annotations

import datetime
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36,
                        45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58}

ROW_SCHEMA = "book string, sheet string, sheet_no int, row_no int, cells array<string>, error string"
INVENTORY_SCHEMA = "path string, sheet string, sheet_no int, rows int, columns int, ok boolean, error string"
BATCH_ROWS = 4096


class SheetError(Exception):
    """A sheet part is missing or its XML cannot be parsed."""


def _first_line(exc: BaseException) -> str:
    text = str(exc).strip() or type(exc).__name__
    return f"{type(exc).__name__}: {text.splitlines()[0]}"


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", code)
    return re.search(r"[dmyhs]", cleaned, re.IGNORECASE) is not None


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        elif "a" <= ch <= "z":
            n = n * 26 + ord(ch) - 96
        else:
            break
    return n


_REF = re.compile(r'("[^"]*")|(?<![A-Za-z_])(\$?)([A-Z]{1,3})(\$?)(\d+)(?![\w(])')


def _col_letters(n: int) -> str:
    letters = ""
    while n:
        n, rem = divmod(n - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def shift_formula(formula: str, rows: int, cols: int) -> str:
    """Move the relative A1 references of a formula by ``rows`` and ``cols``.

    Used for cells that share another cell's formula: the shared text is written
    once, at its anchor cell, and each other cell reads it moved by its offset.
    ``$``-anchored parts and quoted text stay as they are.
    """
    def move(m: re.Match) -> str:
        if m.group(1):
            return m.group(1)
        col_abs, col, row_abs, row = m.group(2), m.group(3), m.group(4), m.group(5)
        new_col = col if col_abs else _col_letters(_col_index(col) + cols)
        new_row = row if row_abs else str(int(row) + rows)
        return f"{col_abs}{new_col}{row_abs}{new_row}"
    return _REF.sub(move, formula)


def _split_ref(ref: str) -> tuple[int, int]:
    letters = "".join(ch for ch in ref if ch.isalpha())
    digits = "".join(ch for ch in ref if ch.isdigit())
    return int(digits or 0), _col_index(letters)


def _serial_to_date(text: str, date1904: bool) -> str:
    value = float(text)
    if date1904:
        base = datetime.datetime(1904, 1, 1)
    else:
        base = datetime.datetime(1899, 12, 30)
    day, fraction = divmod(value, 1)
    if not date1904 and 0 <= value < 60:
        day += 1
    moment = base + datetime.timedelta(days=day, milliseconds=round(fraction * 86400000))
    return moment.date().isoformat()


class Workbook:
    """Shared parts of one opened workbook: sheet list, shared strings, date styles."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        rels = {}
        try:
            for rel in ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
                target = rel.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                rels[rel.get("Id")] = target
        except KeyError:
            pass
        pr = book.find(f"{_MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        self.sheets = []
        for i, sheet in enumerate(book.iter(f"{_MAIN}sheet"), start=1):
            part = rels.get(sheet.get(f"{_REL}id"), f"xl/worksheets/sheet{i}.xml")
            self.sheets.append((i, sheet.get("name"), part))
        self.strings = self._shared_strings()
        self.date_styles = self._date_styles()

    def _shared_strings(self) -> list[str]:
        try:
            root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        except KeyError:
            return []
        return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]

    def _date_styles(self) -> set[int]:
        try:
            root = ET.fromstring(self.zip.read("xl/styles.xml"))
        except KeyError:
            return set()
        custom = {int(f.get("numFmtId")): _is_date_code(f.get("formatCode", ""))
                  for f in root.iter(f"{_MAIN}numFmt")}
        xfs = root.find(f"{_MAIN}cellXfs")
        dates = set()
        if xfs is not None:
            for idx, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in BUILTIN_DATE_FORMATS or custom.get(fmt, False):
                    dates.add(idx)
        return dates

    def cell_text(self, cell: ET.Element, formulas: bool, shared: dict | None = None) -> str | None:
        kind = cell.get("t", "n")
        formula = cell.find(f"{_MAIN}f")
        if formulas and formula is not None:
            if formula.get("t") == "shared" and shared is not None:
                key, ref = formula.get("si"), cell.get("r", "")
                if formula.text:
                    shared[key] = (formula.text, _split_ref(ref))
                elif key in shared:
                    text, (row0, col0) = shared[key]
                    row, col = _split_ref(ref)
                    return "=" + shift_formula(text, row - row0, col - col0)
            return "=" + (formula.text or "")
        value = cell.find(f"{_MAIN}v")
        raw = value.text if value is not None else None
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return None if inline is None else "".join(t.text or "" for t in inline.iter(f"{_MAIN}t"))
        if raw is None:
            return None
        if kind == "s":
            return self.strings[int(raw)]
        if kind == "b":
            return "True" if raw.strip() in ("1", "true") else "False"
        if kind in ("str", "e", "d"):
            return raw
        style = int(cell.get("s", "0"))
        if style in self.date_styles:
            try:
                return _serial_to_date(raw, self.date1904)
            except (ValueError, OverflowError):
                return raw
        return raw

    def sheet_cells(self, part: str, formulas: bool) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Rows of one sheet as ``(row_no, {column_no: text})``, streaming."""
        try:
            data = self.zip.open(part)
        except KeyError as exc:
            raise SheetError(f"missing sheet part {part}") from exc
        row_no = 0
        shared: dict = {}
        try:
            for _, elem in ET.iterparse(data, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                row_no = int(elem.get("r", row_no + 1))
                cells, col = {}, 0
                for cell in elem.findall(f"{_MAIN}c"):
                    ref = cell.get("r")
                    col = _col_index(ref) if ref else col + 1
                    cells[col] = self.cell_text(cell, formulas, shared)
                elem.clear()
                if cells:
                    yield row_no, cells
        except SheetError:
            raise
        except Exception as exc:
            raise SheetError(_first_line(exc)) from exc

    def sheet_size(self, part: str, formulas: bool = True) -> tuple[int, int]:
        """``(last row, last column)`` of a sheet; raises :class:`SheetError` when unreadable."""
        last_row = last_col = 0
        for row_no, cells in self.sheet_cells(part, formulas):
            last_row = max(last_row, row_no)
            last_col = max(last_col, max(cells))
        return last_row, last_col


def _open(content: bytes) -> tuple[Workbook | None, str | None]:
    try:
        return Workbook(content), None
    except Exception as exc:
        return None, _first_line(exc)


def read_sheet_rows(path: str, content: bytes, formulas: bool = True,
                    first_sheet_only: bool = False, mark_empty: bool = False) -> Iterator[dict]:
    """Every row of every sheet, padded from column A to the sheet's last column.

    With ``mark_empty``, a sheet without rows gives one row numbered 0.
    """
    book, error = _open(content)
    if book is None:
        yield {"book": path, "sheet": None, "sheet_no": None, "row_no": None, "cells": None, "error": error}
        return
    for sheet_no, name, part in book.sheets[:1] if first_sheet_only else book.sheets:
        try:
            # A full first pass with the same settings: a sheet either fails here,
            # before any of its rows is emitted, or is read whole.
            last_row, width = book.sheet_size(part, formulas)
        except SheetError as exc:
            yield {"book": path, "sheet": name, "sheet_no": sheet_no, "row_no": None, "cells": None,
                   "error": str(exc)}
            continue
        if mark_empty and last_row == 0:
            yield {"book": path, "sheet": name, "sheet_no": sheet_no, "row_no": 0, "cells": [], "error": None}
        expected = 1
        for row_no, cells in book.sheet_cells(part, formulas):
            for gap in range(expected, row_no):
                yield {"book": path, "sheet": name, "sheet_no": sheet_no, "row_no": gap,
                       "cells": [None] * width, "error": None}
            yield {"book": path, "sheet": name, "sheet_no": sheet_no, "row_no": row_no,
                   "cells": [cells.get(c) for c in range(1, width + 1)], "error": None}
            expected = row_no + 1
        for gap in range(expected, last_row + 1):
            yield {"book": path, "sheet": name, "sheet_no": sheet_no, "row_no": gap,
                   "cells": [None] * width, "error": None}


def _batched(rows: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    buf = []
    for row in rows:
        buf.append(row)
        if len(buf) >= BATCH_ROWS:
            yield pd.DataFrame(buf, columns=columns)
            buf = []
    if buf:
        yield pd.DataFrame(buf, columns=columns)


def sheet_rows(files: DataFrame, formulas: bool = True, first_sheet_only: bool = False,
               mark_empty: bool = False) -> DataFrame:
    """``(book, sheet, sheet_no, row_no, cells, error)`` for every sheet row of every file."""
    columns = ["book", "sheet", "sheet_no", "row_no", "cells", "error"]

    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_sheet_rows(path, bytes(content), formulas, first_sheet_only, mark_empty)
                for out in _batched(rows, columns):
                    yield out.astype({"sheet_no": "Int32", "row_no": "Int32"})

    return files.select("path", "content").mapInPandas(read, ROW_SCHEMA)


def sheet_inventory(files: DataFrame) -> DataFrame:
    """One row per sheet with its last row and column, or the error that stopped it."""
    columns = ["path", "sheet", "sheet_no", "rows", "columns", "ok", "error"]

    def inventory(path: str, content: bytes) -> Iterator[dict]:
        book, error = _open(content)
        if book is None:
            yield {"path": path, "sheet": None, "sheet_no": None, "rows": None, "columns": None,
                   "ok": False, "error": error}
            return
        for sheet_no, name, part in book.sheets:
            try:
                rows, cols = book.sheet_size(part)
                yield {"path": path, "sheet": name, "sheet_no": sheet_no, "rows": rows, "columns": cols,
                       "ok": True, "error": None}
            except SheetError as exc:
                yield {"path": path, "sheet": name, "sheet_no": sheet_no, "rows": None, "columns": None,
                       "ok": False, "error": str(exc)}

    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for out in _batched(inventory(path, bytes(content)), columns):
                    yield out.astype({"sheet_no": "Int32", "rows": "Int32", "columns": "Int32"})

    return files.select("path", "content").mapInPandas(read, INVENTORY_SCHEMA)


def book_name(path: Column) -> Column:
    """File name without folder and extension."""
    return F.regexp_extract(path, r"([^/\\]*?)(\.[^./\\]*)?$", 1)


def csv_field(cell: Column) -> Column:
    """One CSV field: empty for null; quoted, quotes doubled, when it holds , \" CR or LF."""
    text = F.coalesce(cell, F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(text)


def csv_line(cells: Column) -> Column:
    """A sheet row as one CSV line (without the line end).

    The empty cell of a single column is written as two quotes, as readers skip empty lines.
    """
    only_empty = (F.size(cells) == 1) & (F.coalesce(F.get(cells, F.lit(0)), F.lit("")) == "")
    return F.when(only_empty, '""').otherwise(F.array_join(F.transform(cells, csv_field), ","))


def table_from_first_sheet(files: DataFrame) -> DataFrame:
    """First sheet of each book in long form: ``(path, row_no, column_no, column_name, value, error)``.

    Row 1 gives the column names; every later row, padded to the sheet's width, is
    a record. Formulas give their cached values.
    """
    rows = sheet_rows(files, formulas=False, first_sheet_only=True)
    header = rows.where(F.col("row_no") == 1).select(F.col("book").alias("h_book"), F.col("cells").alias("header"))
    data = rows.where((F.col("row_no") > 1) | F.col("row_no").isNull())
    joined = data.join(header, data.book == header.h_book, "left")
    cells = joined.select("book", "row_no", "error", "header",
                          F.posexplode_outer("cells").alias("pos", "value"))
    return cells.select(
        F.col("book").alias("path"), "row_no",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        F.get(F.col("header"), F.col("pos")).alias("column_name"),
        "value", "error")


def first_sheet_table(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """First sheets of workbooks sharing a layout, as one typed wide table.

    ``rows`` come from :func:`sheet_rows` with ``first_sheet_only``, best written to a table
    first: they are used twice, for the headers and for the data.
    ``columns`` maps header names to Spark types; each data row's cells are picked
    by the position of that name in its own sheet's header (so books may order the
    columns differently) and cast with ``try_cast``; a missing column is null.
    Adds ``path`` and ``row_no``. Unreadable books contribute no rows.
    """
    rows = rows.where(F.col("error").isNull())
    header = rows.where(F.col("row_no") == 1).select(F.col("book").alias("h_book"), F.col("cells").alias("header"))
    data = rows.where(F.col("row_no") > 1)
    joined = data.join(header, data.book == header.h_book)
    picked = [F.get(F.col("cells"), (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int"))
              .try_cast(dtype).alias(name) for name, dtype in columns.items()]
    return joined.select(F.col("book").alias("path"), "row_no", *picked)
