"""What each re-delivery of an archived feed changed, record by record.

Every archive is opened once.  Its records become short fingerprints, counted
within the archive, and only those meet the previous delivery of the same path.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.operators.lookup import is_small, maybe_broadcast
from dropload.plans.archived import feed_files
from dropload.plans.history import DATASETS
from dropload.plans.xmlfeeds import ROW_TAGS
from dropload.session import checkpoint_root
from dropload.sources.archives import open_members
from dropload.sources.jsondocs import cut_envelope, decode_json
from dropload.sources.xmldocs import document_rows

PRINTS = pa.schema([("feed", pa.string()), ("rel_path", pa.string()), ("load_date", pa.date32()), ("record", pa.binary()), ("n", pa.int64())])


@lru_cache(maxsize=100_000)
def _number(text: str) -> bytes:
    """The same bytes for all ways to write one number; bytes, so that they never equal a string."""
    sign, digits, exponent = Decimal(text).as_tuple()
    short = "".join(map(str, digits)).strip("0")
    exponent += len(digits) - len("".join(map(str, digits)).rstrip("0"))
    return f"{'-' * sign}{short}e{exponent}".encode() if short else b"0"


def _json_records(data: bytes) -> Iterator[str]:
    _, _, parts = cut_envelope(decode_json(data))
    for _, part in parts:
        for record in json.loads(part, parse_int=_number, parse_float=_number, object_pairs_hook=lambda pairs: tuple(sorted(dict(pairs).items()))):
            yield repr([field for field in record if field[1] is not None] if isinstance(record, tuple) else [])


def _xml_records(data: bytes, tag: str) -> Iterator[str]:
    try:
        rows = document_rows(data, tag, False)
    except Exception:  # a malformed document holds no records
        return
    for fields in rows:
        yield repr(sorted((name, text) for name, text in fields.items() if text))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for feed, path, day, content in zip(*(batch.column(name) for name in ("feed", "rel_path", "load_date", "content"))):
            members, error = open_members(content.as_py() or b"")
            if error is not None:
                continue
            feed, tag, found = feed.as_py(), ROW_TAGS.get(feed.as_py()), Counter()
            for name, _, data in members:
                if name.lower().endswith(".xml" if tag else ".json"):
                    records = _xml_records(data, tag) if tag else _json_records(data)
                    found.update(hashlib.blake2b(r.encode(errors="surrogatepass"), digest_size=16).digest() for r in records)
            n = len(found) + 1  # the row without a record says that the archive is readable
            yield pa.record_batch([
                pa.array([feed] * n, pa.string()), pa.array([path.as_py()] * n, pa.string()), pa.array([day.as_py()] * n, pa.date32()),
                pa.array([None, *found.keys()], pa.binary()), pa.array([0, *found.values()], pa.int64())], schema=PRINTS)


def delivered_again(files: DataFrame) -> DataFrame:
    """``files`` whose path was delivered on several days; all files when there are too many such paths to look up in place."""
    again = files.groupBy("rel_path").agg((F.min("load_date") < F.max("load_date")).alias("again")).filter("again").select("rel_path")
    return files.join(F.broadcast(again), "rel_path", "left_semi") if is_small(again) else files


def redelivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Records added, removed and kept by each delivery of a path, against the path's previous readable archive.

    Records are equal when the same fields have the same values; fields without a
    value, the order of fields and records, and member names do not matter.
    Repeated records count.  JSON numbers are compared by value, text exactly.
    """
    files = delivered_again(feed_files(spark, tables, [*ROW_TAGS, *DATASETS]))
    checkpoint_root(spark)
    prints = files.select("feed", "rel_path", "load_date", "content").mapInArrow(
        _fingerprints, "feed string, rel_path string, load_date date, record binary, n long").checkpoint()
    of_path = Window.partitionBy("rel_path").orderBy("load_date")
    deliveries = prints.filter("record is null").select(
        "feed", "rel_path", "load_date", F.lag("load_date").over(of_path).alias("previous_date"), F.lead("load_date").over(of_path).alias("next_date"))
    # a delivery's records are new on its own day and old on the day of the next one
    days = maybe_broadcast(deliveries.select("rel_path", "load_date", "previous_date", "next_date"), materialize=True)
    sides = F.array(
        F.struct(F.when(F.col("previous_date").isNotNull(), F.col("load_date")).alias("day"), F.col("n").alias("new"), F.lit(0).cast("long").alias("old")),
        F.struct(F.col("next_date").alias("day"), F.lit(0).cast("long").alias("new"), F.col("n").alias("old")))
    compared = prints.filter("record is not null").join(days, ["rel_path", "load_date"]).select(
        "rel_path", "record", F.inline(sides)).filter("day is not null").groupBy("rel_path", "day", "record").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"))
    kept = F.least("new", "old")
    changes = compared.groupBy("rel_path", F.col("day").alias("load_date")).agg(
        F.sum(F.col("new") - kept).alias("added"), F.sum(F.col("old") - kept).alias("removed"), F.sum(kept).alias("kept"))
    return deliveries.filter("previous_date is not null").join(changes, ["rel_path", "load_date"], "left").fillna(0).select(
        "feed", "rel_path", "load_date", "previous_date", "added", "removed", "kept")
