"""Excel workbooks (XLSX and XLSB) as a grid of cell texts.

A workbook decodes in one task (``mapInArrow``) into a *grid*: one row per
sheet row with ``sheet_index`` (1-based, workbook order), ``sheet_name``,
``row_no`` (the sheet's 1-based row number), ``row_pos`` (1-based among the
sheet's rows holding cells), ``book_pos`` (the same across all sheets in
order), ``book_row`` (like ``book_pos``, but each sheet counts from row 1 to its
last row with a value, blank rows included) and ``cells`` (texts by column
position, null where no cell).  Jobs bind columns with ``cells[i]``.

Cell text: strings (shared, inline or rich) as stored; numbers without
exponent, whole numbers without a decimal point, others in shortest decimal
form; date-formatted cells as yyyy-mm-dd counting serial days from
1899-12-30; booleans as TRUE/FALSE; errors as their code text.
"""

from __future__ import annotations

import datetime
import io
import re
import struct
import xml.etree.ElementTree as ET
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dropload.sources.archives import single_rows

GRID_SCHEMA = (
    "rel_path string, load_date date, sheet_index int, sheet_name string, row_no bigint, row_pos bigint, "
    "book_pos bigint, book_row bigint, cells array<string>"
)
CATALOG_SCHEMA = (
    "rel_path string, load_date date, sheet_index int, sheet_name string, rows bigint, max_col int, error string"
)
_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = datetime.date(1899, 12, 30)
_ERRORS = {0x00: "#NULL!", 0x07: "#DIV/0!", 0x0F: "#VALUE!", 0x17: "#REF!", 0x1D: "#NAME?", 0x24: "#NUM!", 0x2A: "#N/A"}


def number_text(x: float) -> str:
    if x != x or x in (float("inf"), float("-inf")):
        return str(x)
    if float(x).is_integer():
        return str(int(x))
    return np.format_float_positional(x, trim="-")


def date_text(x: float) -> str:
    return (_EPOCH + datetime.timedelta(days=int(x // 1))).isoformat()


def col_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyDMY]", code))


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = (base.rsplit("/", 1)[0] + "/" + target).split("/") if "/" in base else target.split("/")
    out = []
    for p in parts:
        if p == "..":
            out and out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


def _rels(zf: zipfile.ZipFile, part: str) -> dict:
    folder, name = part.rsplit("/", 1) if "/" in part else ("", part)
    path = f"{folder}/_rels/{name}.rels" if folder else f"_rels/{name}.rels"
    if path not in zf.namelist():
        return {}
    root = ET.fromstring(zf.read(path))
    return {r.get("Id"): _resolve(part, r.get("Target")) for r in root.iter(f"{_NS_PKG}Relationship")}


# ---------------------------------------------------------------- XLSX

def _xlsx_shared(zf, names) -> list:
    path = "xl/sharedStrings.xml"
    if path not in names:
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(zf.read(path))):
        if el.tag == f"{_NS_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t")))
            el.clear()
    return out


def _xlsx_date_styles(zf, names) -> set:
    path = "xl/styles.xml"
    if path not in names:
        return set()
    root = ET.fromstring(zf.read(path))
    custom = {}
    fmts = root.find(f"{_NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
    dates = set()
    xfs = root.find(f"{_NS_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_NS_MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                dates.add(i)
    return dates


def _xlsx_sheets(zf) -> list:
    book = "xl/workbook.xml"
    root = ET.fromstring(zf.read(book))
    rels = _rels(zf, book)
    out = []
    sheets = root.find(f"{_NS_MAIN}sheets")
    for s in (sheets if sheets is not None else []):
        out.append((s.get("name"), rels.get(s.get(f"{_NS_REL}id"))))
    return out


def _xlsx_rows(zf, part, shared, date_styles):
    """Yield (row_no, {col: text}) for one worksheet part."""
    seq = 0
    for _, el in ET.iterparse(io.BytesIO(zf.read(part))):
        if el.tag != f"{_NS_MAIN}row":
            continue
        seq = int(el.get("r")) if el.get("r") else seq + 1
        cells, pos = {}, -1
        for c in el.findall(f"{_NS_MAIN}c"):
            ref = c.get("r")
            pos = col_index(ref) if ref else pos + 1
            t = c.get("t", "n")
            v = c.find(f"{_NS_MAIN}v")
            text = None
            if t == "inlineStr":
                is_ = c.find(f"{_NS_MAIN}is")
                text = "".join(x.text or "" for x in is_.iter(f"{_NS_MAIN}t")) if is_ is not None else None
            elif v is not None and v.text is not None:
                raw = v.text
                if t == "s":
                    text = shared[int(raw)]
                elif t in ("str", "e"):
                    text = raw
                elif t == "b":
                    text = "TRUE" if raw.strip() == "1" else "FALSE"
                else:
                    x = float(raw)
                    text = date_text(x) if int(c.get("s", "0")) in date_styles else number_text(x)
            cells[pos] = text
        el.clear()
        yield seq, cells


def iter_xlsx(blob: bytes, first_sheet_only: bool = False):
    """Yield (sheet_name, rows) in workbook order; rows is a lazy iterator of (row_no, {col: text})."""
    zf = zipfile.ZipFile(io.BytesIO(blob))
    names = set(zf.namelist())
    shared = _xlsx_shared(zf, names)
    dates = _xlsx_date_styles(zf, names)
    for name, part in _xlsx_sheets(zf):
        yield name, (_xlsx_rows(zf, part, shared, dates) if part in names else iter(()))
        if first_sheet_only:
            break


def read_xlsx(blob: bytes, first_sheet_only: bool = False):
    """[(sheet_name, [(row_no, {col: text})])] in workbook order."""
    return [(name, list(rows)) for name, rows in iter_xlsx(blob, first_sheet_only)]


# ---------------------------------------------------------------- XLSB

def _records(data: bytes):
    """Yield (type, payload) of a BIFF12 record stream."""
    i, n = 0, len(data)
    while i < n:
        rtype = data[i]
        i += 1
        if rtype & 0x80:
            rtype = (rtype & 0x7F) | (data[i] << 7)
            i += 1
        size, shift = 0, 0
        for _ in range(4):
            b = data[i]
            i += 1
            size |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                break
        yield rtype, data[i:i + size]
        i += size


def _wide(buf: bytes, pos: int):
    n = struct.unpack_from("<I", buf, pos)[0]
    s = buf[pos + 4:pos + 4 + 2 * n].decode("utf-16-le", "replace")
    return s, pos + 4 + 2 * n


def _rk(v: int) -> float:
    if v & 0x02:
        x = float(v >> 2 if v < 0x80000000 else (v - (1 << 32)) >> 2)
    else:
        x = struct.unpack("<d", struct.pack("<Q", (v & 0xFFFFFFFC) << 32))[0]
    return x / 100 if v & 0x01 else x


def _xlsb_shared(zf, names) -> list:
    path = "xl/sharedStrings.bin"
    if path not in names:
        return []
    out = []
    for rtype, p in _records(zf.read(path)):
        if rtype == 19:
            out.append(_wide(p, 1)[0])
    return out


def _xlsb_sheets(zf) -> list:
    book = "xl/workbook.bin"
    rels = _rels(zf, book)
    out = []
    for rtype, p in _records(zf.read(book)):
        if rtype == 156:
            rid, pos = _wide(p, 8)
            name, _ = _wide(p, pos)
            out.append((name, rels.get(rid)))
    return out


def _xlsb_rows(zf, part, shared):
    row, cells = None, {}
    for rtype, p in _records(zf.read(part)):
        if rtype == 0:
            if row is not None:
                yield row + 1, cells
            row, cells = struct.unpack_from("<I", p, 0)[0], {}
            continue
        if rtype not in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 62):
            continue
        col = struct.unpack_from("<I", p, 0)[0]
        text = None
        if rtype == 2:
            text = number_text(_rk(struct.unpack_from("<I", p, 8)[0]))
        elif rtype in (3, 11):
            text = _ERRORS.get(p[8], "#ERR")
        elif rtype in (4, 10):
            text = "TRUE" if p[8] else "FALSE"
        elif rtype in (5, 9):
            text = number_text(struct.unpack_from("<d", p, 8)[0])
        elif rtype in (6, 8):
            text = _wide(p, 8)[0]
        elif rtype == 62:
            text = _wide(p, 9)[0]
        elif rtype == 7:
            text = shared[struct.unpack_from("<I", p, 8)[0]]
        cells[col] = text
    if row is not None:
        yield row + 1, cells


def iter_xlsb(blob: bytes, first_sheet_only: bool = False):
    """Yield (sheet_name, rows) of a binary workbook, rows lazily."""
    zf = zipfile.ZipFile(io.BytesIO(blob))
    names = set(zf.namelist())
    shared = _xlsb_shared(zf, names)
    for name, part in _xlsb_sheets(zf):
        yield name, (_xlsb_rows(zf, part, shared) if part in names else iter(()))
        if first_sheet_only:
            break


def read_xlsb(blob: bytes, first_sheet_only: bool = False):
    return [(name, list(rows)) for name, rows in iter_xlsb(blob, first_sheet_only)]


# ---------------------------------------------------------------- Spark stages

def with_blank_rows(rows):
    """``rows`` with an empty one for each row number that a sheet leaves out."""
    expected = 1
    for row_no, cells in rows:
        for missing in range(expected, row_no):
            yield missing, {}
        yield row_no, cells
        expected = row_no + 1


def _grid_stream(batches, binary: bool, first_sheet_only: bool, blank_rows: bool):
    schema = pa.schema([
        ("rel_path", pa.string()), ("load_date", pa.date32()), ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()), ("row_no", pa.int64()), ("row_pos", pa.int64()),
        ("book_pos", pa.int64()), ("book_row", pa.int64()), ("cells", pa.list_(pa.string())),
    ])
    reader = iter_xlsb if binary else iter_xlsx
    for batch in batches:
        out = {n: [] for n in schema.names}
        for path, day, blob in single_rows(batch):
            # A workbook is all or nothing: rows are staged until it decodes to the end.
            staged = {n: [] for n in schema.names}
            try:
                book = before = 0
                for si, (name, rows) in enumerate(reader(blob or b"", first_sheet_only), start=1):
                    pos = last = 0
                    for row_no, cells in with_blank_rows(rows) if blank_rows else rows:
                        if not cells and not blank_rows:
                            continue
                        if any(text is not None for text in cells.values()):
                            last = row_no
                        pos += 1
                        book += 1
                        width = max(cells, default=-1) + 1
                        for k, v in zip(schema.names, (path, day, si, name, row_no, pos, book, before + row_no,
                                                       [cells.get(i) for i in range(width)])):
                            staged[k].append(v)
                    before += last
            except Exception:
                continue
            for k in schema.names:
                out[k].extend(staged[k])
            if len(out["rel_path"]) >= 2000:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out = {n: [] for n in schema.names}
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _catalog_stream(batches, binary: bool):
    schema = pa.schema([
        ("rel_path", pa.string()), ("load_date", pa.date32()), ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()), ("rows", pa.int64()), ("max_col", pa.int32()), ("error", pa.string()),
    ])
    reader = iter_xlsb if binary else iter_xlsx
    for batch in batches:
        out = {n: [] for n in schema.names}
        for path, day, blob in single_rows(batch):
            try:
                sheets = []
                for si, (name, rows) in enumerate(reader(blob or b""), start=1):
                    n, width = 0, 0
                    for _, cells in rows:
                        if cells:
                            n += 1
                            width = max(width, max(cells) + 1)
                    sheets.append((si, name, n, width, None))
            except Exception as exc:
                sheets = [(None, None, None, None, str(exc)[:300])]
            for si, name, nrows, maxc, err in sheets:
                for k, v in zip(schema.names, (path, day, si, name, nrows, maxc, err)):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def workbook_grid(files: DataFrame, binary: bool = False, first_sheet_only: bool = False,
                  blank_rows: bool = False) -> DataFrame:
    """Grid rows of each workbook in ``files``; unreadable workbooks give no rows.

    Rows without cells are left out unless ``blank_rows``.
    """
    src = files.select("rel_path", "load_date", "content")
    return src.mapInArrow(lambda it: _grid_stream(it, binary, first_sheet_only, blank_rows), GRID_SCHEMA)


def workbook_catalog(files: DataFrame, binary: bool = False) -> DataFrame:
    """One row per sheet (sheet_index, sheet_name, rows, max_col), or one error row per unreadable workbook."""
    src = files.select("rel_path", "load_date", "content")
    return src.mapInArrow(lambda it: _catalog_stream(it, binary), CATALOG_SCHEMA)
