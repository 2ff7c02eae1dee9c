"""dBase III tables (.DBF): header catalog, record audit and record decoding.

Layout: a 32-byte header (record count at offset 4, header length at 8,
record length at 10, little-endian; last update as year-1900, month, day at
1-3), then 32-byte field descriptors ended by 0x0D, then fixed-length records
whose first byte is '*' when the record is deleted.

Header numbers are read with built-in expressions.  Records are cut into
ranges of ``range_records`` with binary ``substring``, so each Python batch
decodes a bounded slice; values become text: character fields decoded as
cp1252 and stripped of surrounding spaces, numbers stripped, dates
'yyyymmdd' -> 'yyyy-mm-dd', logicals T/Y -> 'true' and F/N -> 'false', and
blank values or '?' -> null.
"""

from __future__ import annotations

import datetime
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RANGE_RECORDS = 50_000
HEAD_BYTES = 32 + 32 * 255 + 1

INFO_SCHEMA = (
    "rel_path string, load_date date, header_ok boolean, stated bigint, present bigint, deleted bigint, "
    "last_update date, fields array<struct<position:int,name:string,type:string,length:int,decimals:int>>, "
    "error string"
)
RECORD_SCHEMA = "rel_path string, load_date date, record_no bigint, names array<string>, values array<string>"


def parse_header(head: bytes):
    """(header_len, record_len, stated, last_update, [(name, type, length, decimals, offset)]) or raise ValueError."""
    if len(head) < 32:
        raise ValueError("header shorter than 32 bytes")
    yy, mm, dd = head[1], head[2], head[3]
    stated, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields, pos, offset = [], 32, 1
    while True:
        if pos >= len(head):
            raise ValueError("field descriptors not terminated")
        if head[pos] == 0x0D:
            break
        if pos + 32 > len(head):
            raise ValueError("truncated field descriptor")
        d = head[pos:pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode("cp1252", "replace")
        ftype = chr(d[11])
        length, decimals = d[16], d[17]
        fields.append((name, ftype, length, decimals, offset))
        offset += length
        pos += 32
    try:
        last = datetime.date(1900 + yy, mm, dd)
    except ValueError:
        last = None
    return header_len, record_len, stated, last, fields


#: The character of each cp1252 byte in UTF-8, padded to three bytes, and its length there.
_UTF8 = [bytes([b]).decode("cp1252", "replace").encode() for b in range(256)]
_UTF8_BYTES = np.frombuffer(b"".join(u.ljust(3, b"\0") for u in _UTF8), np.uint8).reshape(256, 3)
_UTF8_LENGTHS = np.array([len(u) for u in _UTF8], np.uint8)


def cell_texts(block: np.ndarray) -> pa.Array:
    """Each row of cp1252 bytes as text, all rows at once."""
    n, width = block.shape
    if (block < 0x80).all():
        data, offsets = np.ascontiguousarray(block), np.arange(n + 1, dtype=np.int32) * width
    else:
        lengths = _UTF8_LENGTHS[block]
        data = _UTF8_BYTES[block][np.arange(3) < lengths[..., None]]
        offsets = np.concatenate([[0], lengths.sum(axis=1, dtype=np.int64).cumsum()])
    return pa.StringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def typed_texts(block: np.ndarray, ftype: str) -> pa.Array:
    """One field of many records as text by the rules above."""
    text, none = pc.utf8_trim(cell_texts(block), " "), pa.scalar(None, pa.string())
    text = pc.if_else(pc.match_substring_regex(text, r"^(\x00*|\?)$"), none, text)
    if ftype.upper() == "L":
        yes, no = (pc.is_in(text, pa.array(letters)) for letters in (["T", "t", "Y", "y"], ["F", "f", "N", "n"]))
        return pc.if_else(yes, "true", pc.if_else(no, "false", none))
    if ftype.upper() == "D":
        return pc.replace_substring_regex(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", r"\1-\2-\3")
    return text


def _info_stream(batches):
    schema = pa.schema([
        ("rel_path", pa.string()), ("load_date", pa.date32()), ("header_ok", pa.bool_()), ("stated", pa.int64()),
        ("present", pa.int64()), ("deleted", pa.int64()), ("last_update", pa.date32()),
        ("fields", pa.list_(pa.struct([("position", pa.int32()), ("name", pa.string()), ("type", pa.string()),
                                        ("length", pa.int32()), ("decimals", pa.int32())]))),
        ("error", pa.string()),
    ])
    for batch in batches:
        d = batch.to_pydict()
        out = {n: [] for n in schema.names}
        for path, day, blob in zip(d["rel_path"], d["load_date"], d["content"]):
            blob = blob or b""
            row = dict(rel_path=path, load_date=day, header_ok=False, stated=None, present=None, deleted=None,
                       last_update=None, fields=None, error=None)
            try:
                header_len, record_len, stated, last, fields = parse_header(blob[:HEAD_BYTES])
                body = max(0, len(blob) - header_len)
                present = min(stated, body // record_len) if record_len else 0
                flags = np.frombuffer(blob, dtype=np.uint8, count=present * record_len, offset=header_len) \
                    if present else np.zeros(0, dtype=np.uint8)
                deleted = int((flags.reshape(present, record_len)[:, 0] == 0x2A).sum()) if present else 0
                row.update(header_ok=True, stated=stated, present=present, deleted=deleted, last_update=last,
                           fields=[dict(position=i + 1, name=n, type=t, length=ln, decimals=dc)
                                   for i, (n, t, ln, dc, _) in enumerate(fields)])
            except Exception as exc:
                row["error"] = str(exc)[:300]
            for k in schema.names:
                out[k].append(row[k])
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def dbf_info(files: DataFrame) -> DataFrame:
    """One row per file: header completeness, stated/present/deleted records, update date, fields."""
    return files.select("rel_path", "load_date", "content").mapInArrow(_info_stream, INFO_SCHEMA)


def _u(content: Column, pos: int, n: int) -> Column:
    """Little-endian unsigned integer of ``n`` bytes at 1-based ``pos``."""
    total = F.lit(0).cast("bigint")
    for i in range(n):
        byte = F.conv(F.hex(F.substring(content, pos + i, 1)), 16, 10).cast("bigint")
        total = total + F.coalesce(byte, F.lit(0).cast("bigint")) * F.lit(256 ** i).cast("bigint")
    return total


def header_numbers(files: DataFrame, size: Column | None = None) -> DataFrame:
    """Add stated, header_len, record_len, present (whole records in the bytes, capped) and complete.

    ``size`` is the file's size where ``content`` holds only its beginning.
    """
    c = F.col("content")
    size = F.octet_length(c).cast("bigint") if size is None else size
    out = files.withColumn("stated", _u(c, 5, 4)).withColumn("header_len", _u(c, 9, 2)).withColumn(
        "record_len", _u(c, 11, 2)
    )
    whole = F.when(F.col("record_len") > 0, F.floor((size - F.col("header_len")) / F.col("record_len"))).otherwise(0)
    present = F.greatest(F.lit(0).cast("bigint"), F.least(F.col("stated"), whole.cast("bigint")))
    return out.withColumn("present", present).withColumn(
        "complete", (size >= 32) & (F.col("present") == F.col("stated"))
    )


def decode_records(head: bytes, piece: bytes, first: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Numbers, field names and values of the live records in ``piece``, whose first record follows ``first`` others."""
    _, record_len, _, _, fields = parse_header(head)
    n = len(piece) // record_len if record_len else 0
    records = np.frombuffer(piece, np.uint8, count=n * record_len).reshape(n, record_len or 1)
    live = np.nonzero(records[:, 0] != 0x2A)[0]
    records, n, k = records[live], len(live), len(fields)
    columns = [typed_texts(records[:, offset:offset + length], ftype) for _, ftype, length, _, offset in fields]
    by_record = (np.arange(n)[:, None] + np.arange(k) * n).ravel()
    ends = pa.array(np.arange(n + 1) * k, pa.int32())
    values = pa.concat_arrays([pa.array([], pa.string()), *columns]).take(pa.array(by_record))
    names = pa.array([f[0] for f in fields], pa.string()).take(pa.array(np.tile(np.arange(k), n)))
    return live + first + 1, pa.ListArray.from_arrays(ends, names), pa.ListArray.from_arrays(ends, values)


def _records_stream(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            path, day, head, first, piece = (batch.column(c)[i].as_py() for c in ("rel_path", "load_date", "head", "first", "piece"))
            try:
                numbers, names, values = decode_records(head, piece, first)
            except ValueError:  # reported by dbf_truncated
                continue
            n = len(numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * n, pa.string()), pa.array([day] * n, pa.date32()), pa.array(numbers, pa.int64()), names, values],
                ["rel_path", "load_date", "record_no", "names", "values"])


def dbf_records(files: DataFrame, range_records: int = DEFAULT_RANGE_RECORDS,
                rebalance_ranges: int | None = None) -> DataFrame:
    """Live records of complete dBase files: rel_path, load_date, record_no (1-based), names, values.

    Files whose bytes hold fewer records than the header states are left out;
    :func:`dbf_truncated` reports them.  Each range of ``range_records``
    records is one slice of the file's bytes.  By default the slices stay in
    the task that read the file (bounded memory, no data movement); with
    ``rebalance_ranges`` set to a partition count the slices are hashed over
    that many tasks first, so one very large file decodes in parallel at the
    cost of moving its bytes once.
    """
    h = header_numbers(files).filter(F.col("complete") & (F.col("stated") > 0))
    nranges = F.ceil(F.col("stated") / F.lit(range_records)).cast("int")
    r = h.select(
        "rel_path", "load_date", "content", "header_len", "record_len", "stated",
        F.explode(F.sequence(F.lit(0), nranges - 1)).alias("rng"),
    )
    first = (F.col("rng") * F.lit(range_records)).cast("bigint")
    sliced = r.select(
        "rel_path", "load_date",
        F.substring("content", 1, F.col("header_len").cast("int")).alias("head"),
        first.alias("first"),
        F.expr("substring(content, cast(header_len + rng * {0} * record_len + 1 as int), "
               "cast(record_len * least({0}, stated - rng * {0}) as int))".format(range_records)).alias("piece"),
    )
    if rebalance_ranges:
        sliced = sliced.repartition(rebalance_ranges, "rel_path", "load_date", "first")
    return sliced.mapInArrow(_records_stream, RECORD_SCHEMA)


def _header_errors(heads: pd.Series) -> pd.Series:
    def error(head: bytes | None) -> str | None:
        try:
            parse_header(head or b"")
        except ValueError as exc:
            return str(exc)
        return None

    return heads.map(error)


def dbf_truncated(files: DataFrame) -> DataFrame:
    """Report rows for files shorter than their header promises, and for those whose field list cannot be read."""
    head = F.substring("content", 1, HEAD_BYTES)
    checked = header_numbers(files).select(
        "rel_path", "load_date", "complete", "present", "stated", F.pandas_udf(_header_errors, "string")(head).alias("header"))
    return checked.filter(~F.col("complete") | F.col("header").isNotNull()).select(
        "rel_path", "load_date", F.when(F.col("complete"), "header").otherwise("truncated").alias("status"),
        F.when(F.col("complete"), F.col("header")).otherwise(
            F.format_string("%d of %d records present", F.col("present"), F.col("stated"))).alias("error"),
    )
