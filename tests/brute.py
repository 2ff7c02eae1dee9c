"""Independent, single-machine versions of the decode-based reports.

They read the delivery table with pyarrow and decode with the standard
library, one file after another, so they share no code with the Spark jobs.
Only suitable for the small test tables.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile

import pyarrow.parquet as pq


def drop_rows(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/drop_files.parquet").to_pylist():
        key = (r["rel_path"], r["load_date"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def glob_match(pattern: str, path: str) -> bool:
    if not pattern.startswith("/"):
        pattern = "/" + pattern
    rx = "^" + "[^/]*".join(re.escape(p) for p in pattern.split("*")) + "$"
    return re.match(rx, path) is not None


def zip_members(blob: bytes):
    """[(name, bytes)] of a readable archive, or None."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(blob))
        out = []
        for info in zf.infolist():
            if info.filename.endswith("/"):
                continue
            out.append((info.filename, zf.read(info)))
        return out
    except Exception:
        return None


def member_rows(folder: str):
    for r in drop_rows(folder):
        if not r["rel_path"].lower().endswith(".zip"):
            continue
        members = zip_members(r["content"] or b"")
        for name, data in members or []:
            yield r, name, data


def xml_feed(folder: str, pattern: str, tag: str):
    """(rel_path, load_date, member, position, {child: text}) for each row element."""
    out = []
    for r in drop_rows(folder):
        if not glob_match(pattern, r["rel_path"]):
            continue
        members = zip_members(r["content"] or b"")
        for name, data in members or []:
            if not name.lower().endswith(".xml"):
                continue
            try:
                root = ET.fromstring(data)
            except ET.ParseError:
                continue
            for i, el in enumerate(root.iter(tag), start=1):
                fields = {}
                for c in el:
                    fields[c.tag] = c.text if c.text else None
                out.append((r["rel_path"], r["load_date"], name, i, fields))
    return out


def as_long(t):
    return int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and -2**63 <= int(t) < 2**63 else None


def as_int32(t):
    v = as_long(t)
    return v if v is not None and -2**31 <= v < 2**31 else None


def as_double(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def json_docs(folder: str, pattern: str):
    """(rel_path, load_date, member, status, records list or None)."""
    out = []
    for r in drop_rows(folder):
        if not glob_match(pattern, r["rel_path"]):
            continue
        for name, data in zip_members(r["content"] or b"") or []:
            if not name.lower().endswith(".json"):
                continue
            try:
                doc = json.loads(data)
            except Exception:
                out.append((r["rel_path"], r["load_date"], name, "malformed", None))
                continue
            arr = doc.get("T_DADOS") if isinstance(doc, dict) else None
            if not isinstance(arr, list):
                out.append((r["rel_path"], r["load_date"], name, "no_envelope", None))
            elif not arr:
                out.append((r["rel_path"], r["load_date"], name, "empty", []))
            else:
                out.append((r["rel_path"], r["load_date"], name, "ok", arr))
    return out


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def json_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v)
    return None


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()
