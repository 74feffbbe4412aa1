"""Spreadsheet (XLSX) workbooks read on the executors, one sheet per workbook, as text cells.

Workbooks are listed with Spark's ``binaryFile`` source and decoded inside a
``mapInPandas`` task with the standard library only (``zipfile`` and a
streaming XML parser), so parsing scales out with the number of files and
never passes through the driver.  A workbook is decoded by one task; Spark
caps a single file's content at 2 GB.

Decoding rules:

* the sheet is chosen by name or by 0-based index (default: the first), via
  the workbook's relationships;
* row 1 is the header and binds columns by name; a requested column absent
  from the header is NULL;
* shared strings, inline strings and cached formula strings are text;
  booleans are ``TRUE``/``FALSE``; error cells keep their error text;
* numbers keep the text stored in the file, except numbers whose cell style
  is a date format, which become ISO ``YYYY-MM-DD`` (plus ``HH:MM:SS`` when
  there is a time part), honouring the 1900 and 1904 date systems;
* missing (sparse) cells are NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.decode import decode_files

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _is_date_format(code: str) -> bool:
    bare = _QUOTED.sub("", code).lower()
    return any(ch in bare for ch in "dmyhs") and "general" not in bare


def _serial_to_text(value: float, date1904: bool) -> str:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    else:
        # Serial 60 is the non-existent 1900-02-29; later serials are one day ahead.
        base = dt.datetime(1899, 12, 31) if value < 60 else dt.datetime(1899, 12, 30)
    try:
        moment = base + dt.timedelta(days=value)
    except OverflowError:  # no such day: the cell keeps its number
        return repr(value)
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    if moment.time() == dt.time(0, 0):
        return moment.date().isoformat()
    return moment.isoformat(sep=" ")


def _unescape(text: str) -> str:
    """Characters that XML can't hold stand as _xHHHH_ in a workbook."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _rich_text(item: ET.Element) -> str:
    """Text of a string item: its own and that of its runs, without phonetic hints."""
    parts = [item.find(f"{NS_MAIN}t"), *(run.find(f"{NS_MAIN}t") for run in item.findall(f"{NS_MAIN}r"))]
    return _unescape("".join(t.text or "" for t in parts if t is not None))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _event, el in ET.iterparse(fh):
            if el.tag == f"{NS_MAIN}si":
                out.append(_rich_text(el))
                el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(f"{NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    dates = set()
    xfs = root.find(f"{NS_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                dates.add(i)
    return dates


def _sheet_part(zf: zipfile.ZipFile, sheet: str | int | None) -> tuple[str, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{NS_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    sheets = list(wb.find(f"{NS_MAIN}sheets"))
    if isinstance(sheet, str):
        chosen = [s for s in sheets if s.get("name") == sheet]
        if not chosen:
            raise KeyError(f"no sheet named {sheet!r}")
        el = chosen[0]
    else:
        el = sheets[sheet or 0]
    rid = el.get(f"{NS_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{NS_PKG_REL}Relationship") if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return part, date1904


def read_sheet_rows(content: bytes, sheet: str | int | None = None) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, {column index: text}) for every row of the chosen sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part, date1904 = _sheet_part(zf, sheet)
        strings = _shared_strings(zf)
        date_styles = _date_styles(zf)
        with zf.open(part) as fh:
            next_row = 1
            for _event, el in ET.iterparse(fh):
                if el.tag != f"{NS_MAIN}row":
                    continue
                number = int(el.get("r", next_row))
                next_row = number + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in el.iter(f"{NS_MAIN}c"):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    v = c.find(f"{NS_MAIN}v")
                    raw = v.text if v is not None else None
                    if kind == "inlineStr":
                        is_ = c.find(f"{NS_MAIN}is")
                        text = _rich_text(is_) if is_ is not None else None
                    elif kind == "s":
                        text = strings[int(raw)] if raw is not None else None
                    elif kind == "b":
                        text = None if raw is None else ("TRUE" if raw.strip() in ("1", "true") else "FALSE")
                    elif kind in ("str", "e"):
                        text = _unescape(raw) if raw else raw
                    elif raw is None:
                        text = None
                    elif int(c.get("s", "0")) in date_styles:
                        text = _serial_to_text(float(raw), date1904)
                    else:
                        text = raw
                    if text is not None:
                        cells[col] = text
                yield number, cells
                el.clear()


def iter_workbook_rows(content: bytes, columns: list[str], sheet: str | int | None = None) -> Iterator[tuple]:
    """Data rows of one workbook as (sheet_row, *columns) bound by the header in row 1."""
    header: dict[str, int] | None = None
    for number, cells in read_sheet_rows(content, sheet):
        if header is None:
            header = {name: col for col, name in cells.items()}
            continue
        yield (number, *[cells.get(header[c]) if c in header else None for c in columns])


def decode_workbook(content: bytes, columns: list[str], sheet: str | int | None = None) -> list[tuple]:
    return list(iter_workbook_rows(content, columns, sheet))


def read_xlsx(spark: SparkSession, location: str | list[str], columns: list[str],
              sheet: str | int | None = None) -> DataFrame:
    """Read one sheet of every ``*.xlsx`` under ``location`` as text: path, sheet_row, ``columns``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(location)
             .where(~F.element_at(F.split("path", "/"), -1).startswith("~$")))  # lock files of open workbooks
    return decode_workbooks(files, columns, sheet)


def decode_workbooks(files: DataFrame, columns: list[str], sheet: str | int | None = None) -> DataFrame:
    """The same for workbooks held in a table with the columns ``path`` and ``content``."""
    def rows(content: bytes, names: list[str]) -> Iterator[tuple]:
        return iter_workbook_rows(content, names, sheet)

    return decode_files(files, "path", "sheet_row", list(columns), rows)
