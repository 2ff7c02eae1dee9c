"""dBase files of a live drop folder, read range by range.

A file in a delivery table is one value, so one task must read all of it.  On
storage it is not: its header tells where each record lies.  So only headers are
read first; small rows that name record ranges are dealt out to all tasks, and each
task reads the bytes of its ranges.  One very large file is decoded by many tasks, and no
file contents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.sources.dbf import DEFAULT_RANGE_RECORDS, HEAD_BYTES, RECORD_SCHEMA, decode_records, header_numbers
from dropload.sources.listing import list_folder, storage


def _with_bytes(rows: DataFrame, root: str) -> DataFrame:
    """Add ``content``: ``length`` bytes of the file ``rel_path`` below ``root`` from ``start`` on, or fewer at its end."""
    names = rows.schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = storage(root)
        for batch in batches:
            for i in range(batch.num_rows):
                path, start, length = (batch.column(c)[i].as_py() for c in ("rel_path", "start", "length"))
                with system.open_input_file(base + path) as file:
                    file.seek(start)
                    piece = file.read(length)
                yield pa.record_batch([*batch.slice(i, 1).columns, pa.array([piece], pa.binary())], [*names, "content"])

    return rows.mapInArrow(read, rows.withColumn("content", F.lit(None).cast("binary")).schema)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            path, day, head, first, piece = (batch.column(c)[i].as_py() for c in ("rel_path", "load_date", "head", "first", "content"))
            try:
                numbers, names, values = decode_records(head, piece, first)
            except ValueError:  # its field list cannot be read
                continue
            n = len(numbers)
            yield pa.record_batch([pa.array([path] * n, pa.string()), pa.array([day] * n, pa.date32()), pa.array(numbers, pa.int64()),
                                   names, values], ["rel_path", "load_date", "record_no", "names", "values"])


def read_dbf_folder(spark: SparkSession, root: str, load_date: str | None = None, range_records: int = DEFAULT_RANGE_RECORDS,
                    tasks: int | None = None) -> DataFrame:
    """Live records of the complete '.dbf' files below ``root``, columns as :func:`dropload.sources.dbf.dbf_records` gives them.

    load_date defaults to each file's modification day.  The record ranges are
    dealt out over ``tasks`` tasks, by default the session's number of shuffle
    partitions.  Files shorter than their header states are left out.
    """
    day = F.lit(load_date).cast("date") if load_date else F.to_date("modified")
    files = list_folder(spark, root).filter(F.lower("rel_path").endswith(".dbf")).select(
        "rel_path", day.alias("load_date"), "bytes", F.lit(0).cast("bigint").alias("start"), F.lit(HEAD_BYTES).cast("bigint").alias("length"))
    heads = header_numbers(_with_bytes(files, root), F.col("bytes")).filter(F.col("complete") & (F.col("stated") > 0))
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("stated") - 1, F.lit(range_records).cast("bigint")))
    ranges = heads.withColumn("first", first).select(
        "rel_path", "load_date", F.substring("content", 1, F.least("header_len", F.lit(HEAD_BYTES)).cast("int")).alias("head"), "first",
        (F.col("header_len") + F.col("first") * F.col("record_len")).alias("start"),
        (F.least(F.lit(range_records), F.col("stated") - F.col("first")) * F.col("record_len")).alias("length"))
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _with_bytes(ranges.repartition(tasks, "rel_path", "first"), root).mapInArrow(_decode, RECORD_SCHEMA)
