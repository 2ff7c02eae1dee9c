"""Per-file integrity before conversion: empty, short or unreadable payloads.

One Python pass per file checks what its name promises: a ZIP-based file
(.zip, .xlsx) must open and every member must decompress with a matching CRC,
a .dbf must hold all the records its header states, and an .xml file must be
well-formed.  Files named .zip/.xlsx/.dbf count as readable when they are
either a readable ZIP or a complete dBase table.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame

from dropload.sources.archives import zip_readable
from dropload.sources.dbf import HEAD_BYTES, parse_header

SCHEMA = "rel_path string, load_date date, bytes bigint, status string, length bigint, content binary"


def dbf_complete(blob: bytes) -> bool:
    try:
        header_len, record_len, stated, _, _ = parse_header(blob[:HEAD_BYTES])
    except Exception:
        return False
    return header_len + stated * record_len <= len(blob)


def xml_well_formed(blob: bytes) -> bool:
    try:
        for _ in ET.iterparse(io.BytesIO(blob)):
            pass
        return True
    except Exception:
        return False


def file_status(name: str, blob: bytes, listed: int | None, max_member_bytes: int | None = None) -> str:
    if not blob:
        return "empty"
    if listed is not None and len(blob) < listed:
        return "short"
    low = name.lower()
    if low.endswith((".zip", ".xlsx", ".dbf")):
        if not (zip_readable(blob, max_member_bytes) or dbf_complete(blob)):
            return "unreadable"
    elif low.endswith(".xml") and not xml_well_formed(blob):
        return "unreadable"
    return "ok"


def _stream(batches, keep_bad: bool):
    schema = pa.schema([("rel_path", pa.string()), ("load_date", pa.date32()), ("bytes", pa.int64()),
                        ("status", pa.string()), ("length", pa.int64()), ("content", pa.binary())])
    for batch in batches:
        d = batch.to_pydict()
        out = {n: [] for n in schema.names}
        for path, day, listed, blob in zip(d["rel_path"], d["load_date"], d["length"], d["content"]):
            blob = blob or b""
            out["rel_path"].append(path)
            out["load_date"].append(day)
            out["bytes"].append(len(blob))
            status = file_status(path or "", blob, listed)
            out["status"].append(status)
            out["length"].append(listed)
            out["content"].append(blob if keep_bad and status != "ok" else None)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def integrity(files: DataFrame, keep_bad: bool = False) -> DataFrame:
    """rel_path, load_date, bytes present, status ('ok', 'empty', 'short' or 'unreadable'), length.

    With ``keep_bad`` the bytes of files that are not ok ride along in
    ``content``, so quarantining them needs no join back to the payloads.
    """
    src = files.select("rel_path", "load_date", "length", "content")
    return src.mapInArrow(lambda it: _stream(it, keep_bad), SCHEMA)
