"""Reading ``.xlsx`` workbooks inside Spark tasks.

There is no Spark source for spreadsheets, so workbooks are loaded with the
``binaryFile`` source and decoded in ``mapInPandas``: one task per file, many
files in parallel.  A workbook cannot be split, so scale comes from the number
of files.  The decoder is deliberately small: it reads the workbook's sheet
list, shared strings and cell values (shared, inline and formula strings,
numbers, booleans, dates in both epochs) and returns every cell as text,
which is all the Bronze layer keeps.  A file that cannot be decoded yields an
error row instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_DATE_CODE = re.compile(r"[dmyhs]", re.I)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Rows handed back to Spark per Arrow batch, so a huge sheet never sits in memory at once.
_CHUNK_ROWS = 10_000

# Output of the decoder: one row per sheet header (kind 'sheet'), per data row ('row') or per bad file ('error').
OUTPUT_SCHEMA = ("path string, kind string, sheet_no int, sheet_name string, row_no bigint, "
                 "cells array<string>, error string")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.findall("m:numFmts/m:numFmt", _NS)}
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^]]*]', "", custom.get(fid, ""))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _DATE_CODE.search(code)):
            out.add(i)
    return out


def _serial_to_text(value: str, epoch_1904: bool) -> str:
    days = float(value)
    base = dt.datetime(1904, 1, 1) if epoch_1904 else dt.datetime(1899, 12, 30)
    return str(base + dt.timedelta(days=days))


def read_workbook(data: bytes) -> list[tuple[str, list[list[str | None]]]]:
    """Sheets in workbook order as ``(name, rows)``; each row is a list of cell texts (None when empty)."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    epoch_1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    try:
        sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    except KeyError:
        shared = []
    dates = _date_styles(zf)
    sheets = []
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(_REL_ID)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        root = ElementTree.fromstring(zf.read(path))
        rows: dict[int, dict[int, str]] = {}
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r_no = int(row.get("r")) if row.get("r") else (max(rows) + 1 if rows else 1)
            cells = rows.setdefault(r_no, {})
            for pos, c in enumerate(row.findall("m:c", _NS)):
                ref = _CELL_REF.match(c.get("r", ""))
                col = _col_index(ref.group(1)) if ref else (max(cells) + 1 if cells else 0)
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "True" if v.text == "1" else "False"
                elif kind in ("str", "e"):
                    value = v.text
                elif int(c.get("s", "0")) in dates:
                    value = _serial_to_text(v.text, epoch_1904)
                else:
                    value = v.text
                if value is not None:
                    cells[col] = value
        width = max((max(c) + 1 for c in rows.values() if c), default=0)
        dense = [[rows.get(r, {}).get(i) for i in range(width)] for r in range(1, max(rows, default=0) + 1)]
        sheets.append((sheet.get("name"), dense))
    return sheets


def decoder(null_tokens: frozenset[str] = frozenset()):
    """A ``mapInPandas`` body that decodes workbooks; cells whose text is in ``null_tokens`` read as NULL.

    By default every cell keeps its text (a blank cell that holds an empty string stays a value); pass
    tokens such as ``{"NA", "N/A", "NULL"}`` to treat them as missing.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in decode_files(batches):
            if null_tokens and not out.empty:
                out["cells"] = out.apply(
                    lambda r: [None if v in null_tokens else v for v in r["cells"]]
                    if r["kind"] == "row" and r["cells"] is not None else r["cells"], axis=1)
            yield out
    return decode


def decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``binaryFile`` rows in, header / row / error records out."""
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            try:
                sheets = read_workbook(bytes(content))
            except Exception as e:  # a bad file becomes a record, never a failed job
                yield pd.DataFrame([{"path": path, "kind": "error", "sheet_no": None, "sheet_name": None,
                                     "row_no": None, "cells": None, "error": f"{type(e).__name__}: {e}"[:500]}])
                continue
            if not sheets:
                yield pd.DataFrame([{"path": path, "kind": "error", "sheet_no": None, "sheet_name": None,
                                     "row_no": None, "cells": None, "error": "no sheets"}])
            for no, (name, rows) in enumerate(sheets, start=1):
                header = [h if h is not None else "" for h in (rows[0] if rows else [])]
                out = [{"path": path, "kind": "sheet", "sheet_no": no, "sheet_name": name, "row_no": 1,
                        "cells": header, "error": None}]
                for r_no, values in enumerate(rows[1:], start=2):
                    if any(v is not None for v in values):
                        out.append({"path": path, "kind": "row", "sheet_no": no, "sheet_name": name,
                                    "row_no": r_no, "cells": values, "error": None})
                    if len(out) >= _CHUNK_ROWS:
                        yield pd.DataFrame(out)
                        out = []
                if out:
                    yield pd.DataFrame(out)
