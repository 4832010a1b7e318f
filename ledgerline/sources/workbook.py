"""Workbook (XLSX) corpora to a cell table, parsed on executors.

Each file is opened with ``zipfile`` inside a task and one sheet is read with
the standard XML parser. Output rows are ``(path, sheet, row, col, text,
kind)`` with zero-based row and column, for non-empty cells only. ``kind`` is
``text``, ``number`` or ``date``; shared strings, inline strings and date
serials (cells styled with a date format) are resolved, and dates are given as
ISO ``yyyy-mm-dd`` text. A file that cannot be read yields one row with
``kind = 'error'`` and the message as text, and a workbook without the sheet
one row with ``kind = 'no_sheet'``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

CELL_SCHEMA = "path string, sheet string, row int, col int, text string, kind string"

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet", pa.string()), ("row", pa.int32()), ("col", pa.int32()),
    ("text", pa.string()), ("kind", pa.string()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}


def _col_index(ref: str) -> tuple[int, int]:
    letters = re.match(r"[A-Z]+", ref).group(0)
    col = 0
    for ch in letters:
        col = col * 26 + (ord(ch) - 64)
    return int(ref[len(letters):]) - 1, col - 1


def _date_styles(zf) -> set[int]:
    import xml.etree.ElementTree as ET

    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "").lower())
        custom[int(nf.get("numFmtId"))] = any(c in code for c in "dy")
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or custom.get(fmt, False):
            styles.add(i)
    return styles


def _sheet_part(zf, sheet: str) -> str | None:
    import xml.etree.ElementTree as ET

    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for s in book.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            target = targets.get(s.get(_REL_NS), "")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _elements(part, name: str, holder: str):
    """The elements called ``name`` of an XML stream, one at a time; each is dropped after use, so memory stays flat."""
    import xml.etree.ElementTree as ET

    parent, name, holder = None, f"{{{_NS['m']}}}{name}", f"{{{_NS['m']}}}{holder}"
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start" and element.tag == holder:
            parent = element
        elif event == "end" and element.tag == name:
            yield element
            if parent is not None:
                parent.clear()


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def _value(cell, shared: list[str], date_styles: set[int]) -> tuple[str, str]:
    """A cell's text and kind; the text is empty for an empty cell."""
    kind, value = cell.get("t"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return _text_of(cell), "text"
    if value is None or value.text is None:
        return "", "text"
    if kind == "s":
        number = int(value.text)
        if not 0 <= number < len(shared):
            raise ValueError(f"no shared string {number}")
        return shared[number], "text"
    if kind in ("str", "b", "e"):
        return value.text, "text"
    if int(cell.get("s", "0")) in date_styles:
        return (dt.date(1899, 12, 30) + dt.timedelta(days=int(float(value.text)))).isoformat(), "date"
    return value.text, "number"


def _sheet_cells(zf, part: str, shared: list[str], date_styles: set[int]):
    """Row, column, text and kind of the sheet's cells. Rows and cells without a reference follow the one before them."""
    row = -1
    for element in _elements(zf.open(part), "row", "sheetData"):
        row, col = int(element.get("r", row + 2)) - 1, -1
        for cell in element.findall("m:c", _NS):
            col = _col_index(cell.get("r"))[1] if cell.get("r") else col + 1
            text, kind = _value(cell, shared, date_styles)
            if text != "":
                yield row, col, text, kind


def _cells_of(path: str, content: bytes, sheet: str):
    import zipfile

    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        part = _sheet_part(zf, sheet)
        if part is None:
            yield (path, sheet, None, None, None, "no_sheet")
            return
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text_of(si) for si in _elements(zf.open("xl/sharedStrings.xml"), "si", "sst")]
        date_styles = _date_styles(zf)
        # Read to the end first: a file with an unreadable cell gives its error alone, and no sheet is kept in memory for that.
        for _ in _sheet_cells(zf, part, shared, date_styles):
            pass
    except Exception as exc:
        yield (path, sheet, None, None, f"{type(exc).__name__}: {exc}", "error")
        return
    for row, col, text, kind in _sheet_cells(zf, part, shared, date_styles):
        yield (path, sheet, row, col, text, kind)


# Cells handed to Spark at once.
_FLUSH_ROWS = 20_000


def _reader(sheet: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((path.as_py(), content.as_py() or b"") for batch in batches for path, content in zip(batch["path"], batch["content"]))
        cells = (cell for path, content in files for cell in _cells_of(path, content, sheet))
        for rows in batched(cells, _FLUSH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    return read


def workbook_cells(files: DataFrame, sheet: str = "Data Sheet") -> DataFrame:
    """(path, content) workbook rows to the non-empty cells of one sheet."""
    return files.select("path", "content").mapInArrow(_reader(sheet), CELL_SCHEMA)
