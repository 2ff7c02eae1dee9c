"""JSON documents wrapped in an envelope such as ``{"T_DADOS": [ ... ]}``.

A scanner on the executors walks through each document once.  It checks the
JSON, finds the envelope's array and cuts it, between records, into parts of
about a megabyte.  It keeps none of the values, so beyond the document's text it
needs memory for one record only.  The JVM then parses each part into VARIANT
values, whose fields are typed with ``try_variant_get``.  Documents of all sizes
take this one way.  Key names are case-sensitive; of a repeated key the last
value counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropload.sources.archives import open_members, single_rows

ENVELOPE = "T_DADOS"
#: Characters of records that one part holds at least, unless the array ends, and bytes that a task hands on at once.
PART_CHARS = 1_000_000
BYTES_AT_ONCE = 4 * 1024 * 1024
#: Signs of the longest number that Spark's own parser accepts.
LONGEST_NUMBER = 1000
PART_SCHEMA = "rel_path string, load_date date, member string, part_offset bigint, content binary, status string, records bigint"
SPACE = re.compile(r"[ \t\n\r]*")


def _value_scanner(repeated: list[bool]) -> Callable[[str, int], tuple[object, int]]:
    """A function that checks the JSON value at a place and returns where it ends; objects with repeated keys are noted."""

    def members(pairs: list[tuple[str, object]]) -> None:
        if len({name for name, _ in pairs}) < len(pairs):
            repeated.append(True)

    def no_json(word: str) -> None:
        raise ValueError(f"{word} is not JSON")

    def number(digits: str) -> None:
        if len(digits) > LONGEST_NUMBER:
            raise ValueError("a number is too long")

    return json.JSONDecoder(object_pairs_hook=members, parse_int=number, parse_float=number, parse_constant=no_json).scan_once


def _items(text: str, at: int, end: str, item: Callable[[int], int]) -> int:
    """Walk the comma-separated items of the array or object that opens at ``at``; returns the place after it."""
    at = SPACE.match(text, at + 1).end()
    if text[at:at + 1] == end:
        return at + 1
    while True:
        at = SPACE.match(text, item(at)).end()
        if text[at:at + 1] == end:
            return at + 1
        if text[at:at + 1] != ",":
            raise ValueError("a comma is missing")
        at = SPACE.match(text, at + 1).end()


def cut_envelope(text: str, key: str = ENVELOPE, part_chars: int = PART_CHARS) -> tuple[str, int, list[tuple[int, str]]]:
    """A document's status, its number of records, and the records as JSON arrays with the position of their first one.

    status is 'malformed' (not JSON, nested too deeply, or with a number too long
    to be read), 'no_envelope' (the top level is not an object whose ``key`` holds
    an array), 'empty' (the array has no elements) or 'ok'.
    """
    repeated: list[bool] = []
    scan = _value_scanner(repeated)
    cuts: list[tuple[int, int, int, bool]] | None = None
    records = 0

    def record(at: int) -> int:
        nonlocal records
        stop = scan(text, at)[1]
        if cuts and cuts[-1][1] - cuts[-1][0] < part_chars:
            start, _, first, again = cuts.pop()
        else:
            start, first, again = at, records, False
        cuts.append((start, stop, first, again or bool(repeated)))
        repeated.clear()
        records += 1
        return stop

    def member(at: int) -> int:
        nonlocal cuts, records
        if text[at:at + 1] != '"':
            raise ValueError("a name is missing")
        name, at = scanstring(text, at + 1, True)
        at = SPACE.match(text, at).end()
        if text[at:at + 1] != ":":
            raise ValueError("a colon is missing")
        at = SPACE.match(text, at + 1).end()
        if name != key:
            return scan(text, at)[1]
        cuts, records = None, 0
        if text[at:at + 1] != "[":
            return scan(text, at)[1]
        cuts = []
        repeated.clear()
        return _items(text, at, "]", record)

    try:
        at = SPACE.match(text).end()
        at = _items(text, at, "}", member) if text[at:at + 1] == "{" else scan(text, at)[1]
        if SPACE.match(text, at).end() != len(text):
            raise ValueError("more text follows")
    except (StopIteration, ValueError, RecursionError):
        return "malformed", 0, []
    if not cuts:
        return "no_envelope" if cuts is None else "empty", 0, []
    parts = []
    for start, stop, first, again in cuts:
        part = f"[{text[start:stop]}]"
        parts.append((first, json.dumps(json.loads(part), ensure_ascii=False) if again else part))
    return "ok", records, parts


def decode_json(data: bytes) -> str:
    """A JSON document's text; an empty one, which is not JSON, if it is in no Unicode encoding."""
    try:
        return data.decode(json.detect_encoding(data))
    except ValueError:
        return ""


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        yield from single_rows(batch)


def _archived_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The '.json' members of readable archives."""
    for path, day, blob in _documents(batches):
        for name, _, data in open_members(blob or b"")[0] or []:
            if name.lower().endswith(".json"):
                yield [path, day, name, data]


def _cut_documents(documents: Iterator[list], key: str, part_chars: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("rel_path", pa.string()), ("load_date", pa.date32()), ("member", pa.string()), ("part_offset", pa.int64()),
        ("content", pa.binary()), ("status", pa.string()), ("records", pa.int64()),
    ])
    rows, held = [], 0
    for path, day, member, data in documents:
        status, records, parts = cut_envelope(decode_json(data or b""), key, part_chars)
        for first, part in parts or [(0, None)]:
            content = None if part is None else part.encode(errors="replace")
            rows.append((path, day, member, first, content, status, records))
            held += len(content or b"") + 100
            if held >= BYTES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def parse_documents(docs: DataFrame, key: str = ENVELOPE, part_chars: int = PART_CHARS) -> DataFrame:
    """Status, number of records and parsed records of each document (rel_path, load_date, member and content).

    See :func:`cut_envelope` for the status; records is 0 unless it is 'ok'.  A
    long document gives one row for each part (``part_offset`` is the position of
    its first record); ``_records`` keeps the parsed array for
    :func:`explode_records`.  Spark cannot hold a record of more than 16 MiB: such a one is an error.
    """
    src = docs.select("rel_path", "load_date", "member", "content")
    return _parsed(src.mapInArrow(lambda batches: _cut_documents(_documents(batches), key, part_chars), PART_SCHEMA))


def parse_archives(files: DataFrame, key: str = ENVELOPE, part_chars: int = PART_CHARS) -> DataFrame:
    """:func:`parse_documents` of the '.json' members of readable archives, unzipped and cut in one pass.

    Decompressed documents never leave the Python worker, and each task needs only one.
    """
    src = files.select("rel_path", "load_date", "content")
    return _parsed(src.mapInArrow(lambda batches: _cut_documents(_archived_documents(batches), key, part_chars), PART_SCHEMA))


def _parsed(parts: DataFrame) -> DataFrame:
    parsed = F.try_variant_get(F.try_parse_json(F.col("content").cast("string")), "$", "array<variant>")
    too_large = F.raise_error(F.concat(F.lit("a record is too large or too deep: "), "rel_path", F.lit(" "), "member"))
    return parts.withColumn("_records", F.when(F.col("content").isNotNull(), F.coalesce(parsed, too_large.cast("array<variant>"))))


def document_status(parsed: DataFrame) -> DataFrame:
    """One row per document (the first part of a split one): rel_path, load_date, member, status, records."""
    return parsed.filter(F.col("part_offset") == 0)


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per envelope element: ``keep`` columns, ``pos`` (0-based) and ``rec`` (variant)."""
    rows = parsed.filter(F.col("status") == "ok").select(
        *keep, "part_offset", F.posexplode("_records").alias("pos", "rec")
    )
    return rows.withColumn("pos", (F.col("pos") + F.col("part_offset")).cast("bigint")).drop("part_offset")


def typed_field(name: str, spark_type: str) -> Column:
    """Field ``name`` of a record as ``spark_type``; missing keys and JSON null give null.

    As 'string' a number keeps its JSON text (12, 12.5) and a string its content.
    """
    return F.try_variant_get(F.col("rec"), f"$.{name}", spark_type).alias(name)


def value_kind(v: Column) -> Column:
    """'int', 'decimal', 'string', 'null' or 'other' for one JSON value."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "decimal")
        .when(s == "STRING", "string")
        .otherwise("other")
    )


def record_keys(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (record, key present): ``keep`` columns, ``field`` and ``kind``."""
    kv = records.select(*keep, F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("field", "_v"))
    return kv.select(*keep, "field", value_kind(F.col("_v")).alias("kind"))
