"""Small delivery tables built by the tests, with odd rows on purpose.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime
import io
import struct
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def corrupt_crc(blob: bytes) -> bytes:
    """Flip one byte of the first member's compressed data (made-up damage)."""
    b = bytearray(blob)
    name_len, extra_len = struct.unpack_from("<HH", b, 26)
    b[30 + name_len + extra_len + 2] ^= 0xFF
    return bytes(b)


def write_drop(folder: str, rows: list[tuple], dbf_routes=None, feed_rules=None) -> str:
    """Write drop_files.parquet (rel_path, load_date, modified, length, content) under ``folder``."""
    cols = {"rel_path": [], "load_date": [], "modified": [], "length": [], "content": []}
    for r in rows:
        path, day, content = r[0], r[1], r[2]
        length = r[3] if len(r) > 3 else len(content)
        cols["rel_path"].append(path)
        cols["load_date"].append(datetime.date.fromisoformat(day))
        cols["modified"].append(datetime.datetime.fromisoformat(day + " 01:00:00"))
        cols["length"].append(length)
        cols["content"].append(content)
    schema = pa.schema([("rel_path", pa.string()), ("load_date", pa.date32()), ("modified", pa.timestamp("us")),
                        ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.table(cols, schema=schema), f"{folder}/drop_files.parquet")
    routes = dbf_routes or [("OUTL", "auditoria_outl"), ("PROD", "auditoria_prod")]
    pq.write_table(pa.table({"prefix": [r[0] for r in routes], "dataset": [r[1] for r in routes]}),
                   f"{folder}/dbf_routes.parquet")
    rules = feed_rules or [("custo", 1, "/comissao/tabela_zfat_*.zip", "custo"),
                           ("mercado", 2, "*.XLSX", "mercado")]
    pq.write_table(pa.table({"feed": [r[0] for r in rules], "position": pa.array([r[1] for r in rules], pa.int32()),
                             "pattern": [r[2] for r in rules], "dataset": [r[3] for r in rules]}),
                   f"{folder}/feed_rules.parquet")
    return folder


def dbf_bytes(fields: list[tuple[str, str, int, int]], records: list[tuple[bool, list[str]]],
              stated: int | None = None, when=(126, 12, 31), truncate: int = 0) -> bytes:
    """A dBase III table assembled byte by byte: fields (name, type, length, decimals),
    records (deleted, [raw field texts]).  ``truncate`` drops that many trailing bytes."""
    record_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    n = len(records) if stated is None else stated
    head = struct.pack("<B3BIHH20x", 0x03, *when, n, header_len, record_len)
    desc = b""
    for name, ftype, length, dec in fields:
        desc += name.encode("ascii").ljust(11, b"\x00") + ftype.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    body = b""
    for deleted, values in records:
        body += b"*" if deleted else b" "
        for (name, ftype, length, _), v in zip(fields, values):
            raw = v.encode("cp1252")
            body += (raw.rjust(length) if ftype == "N" else raw.ljust(length))[:length]
    data = head + desc + b"\x0d" + body + b"\x1a"
    return data[: len(data) - truncate] if truncate else data
