"""Cut a corpus into shards of nearly equal bytes with sampled splitters.

Rows are ordered by a key made of the text's checksum and a row hash, so equal
texts lie side by side but a text that fills a third of the corpus can still be
cut anywhere.  A size-weighted sample of keys gives quantile boundaries; the
ranges between them are counted exactly, and overfull ones are subdivided.
Each range is then ranked on its own, and exact offsets turn the ranks into
shards: no task ever sees more than a few ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dropload.llm.tables import free_name, read_table, saved

#: Corpus bytes that one range should hold.  Only keys and sizes are ranked, some 40 bytes a row.
RANGE_BYTES = 4 << 30
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 32
KEY_BITS = 63


def _range_of(boundaries: np.ndarray):
    """Column function: the number of the range that holds a key."""

    @F.pandas_udf("int")
    def find(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(np.searchsorted(boundaries, k.to_numpy(np.int64), side="right").astype(np.int32))

    return find


def _count_ranges(keys: DataFrame, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of each range; one small row a range reaches the driver."""
    size, rows = np.zeros(len(boundaries) + 1, np.int64), np.zeros(len(boundaries) + 1, np.int64)
    for r in keys.groupBy(_range_of(boundaries)("key").alias("part")).agg(F.sum("size"), F.count("*")).collect():
        size[r[0]], rows[r[0]] = r[1], r[2]
    return size, rows


def _splitters(keys: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantile boundaries of a sample in which a row's chance is in proportion to its size."""
    wanted = ranges * SAMPLES_PER_RANGE
    sample = keys.filter(F.rand(7) < F.col("size") * F.lit(wanted / total)).select("key").toPandas()["key"]
    return np.unique(np.sort(sample.to_numpy(np.int64))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Put every row into one of ``shards`` shards whose bytes differ by about one document.

    Returns key, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot
    (place in the shard, gapless from 0) and row_id (a number of the input row).
    A null text counts as no bytes.  Equal texts share a shard except where a
    shard ends among them.  Repeated rows and null keys are rows like any other;
    with fewer rows than shards some shards stay empty.  Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.monotonically_increasing_id()
    keys = saved(docs.select(
        F.col(key), (F.octet_length(body).cast("long") + 1).alias("size"), F.crc32(body).alias("text_crc32"), row.alias("row_id"),
    ).withColumn("key", F.shiftleft("text_crc32", 31) + F.xxhash64("row_id").bitwiseAND(0x7FFFFFFF)))
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return keys.select(key, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"), "row_id")

    ranges = max(shards * RANGES_PER_SHARD, -(-total // range_bytes))
    boundaries = _splitters(keys, total, ranges)
    size, rows = _count_ranges(keys, boundaries)
    while True:  # a range much fuller than planned is cut into equal spans of keys
        edges = np.concatenate([[0], boundaries, [2**KEY_BITS - 1]]).astype(object)
        over = [i for i in np.flatnonzero(size > 3 * total / ranges) if rows[i] > 1 and edges[i + 1] - edges[i] > 1]
        more = {int(edges[i] + (edges[i + 1] - edges[i]) * j // n)
                for i in over for n in [int(size[i] * ranges // total) + 1] for j in range(1, n)}
        finer = np.union1d(boundaries, np.array(sorted(more), np.int64))
        if len(finer) == len(boundaries):
            break
        boundaries = finer
        size, rows = _count_ranges(keys, boundaries)
        if max(rows[size > 3 * total / ranges], default=1) <= 1:
            break

    byte_base, row_base = np.cumsum(size) - size, np.cumsum(rows) - rows

    @F.pandas_udf("bytes long, rows long")
    def before(part: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"bytes": byte_base[part], "rows": row_base[part]})

    order = W.partitionBy("part").orderBy("key", "row_id")
    ranked = keys.withColumn("part", _range_of(boundaries)("key")).select(
        key, "size", "text_crc32", "row_id", "part",
        (F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")).alias("ahead"),
        (F.row_number().over(order) - 1).cast("long").alias("rank"),
    ).withColumn("base", before("part"))
    placed = saved(ranked.select(
        key, "size", "text_crc32", "row_id",
        F.least(F.floor((F.col("base.bytes") + F.col("ahead")) * F.lit(float(shards)) / F.lit(float(total))),
                F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("base.rows") + F.col("rank")).alias("place"),
    ))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), "row_id")


def write_shards(docs: DataFrame, target: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet under ``target``, one folder ``shard=N`` each, in slot order inside a file.

    Fails if ``target`` exists.  All columns are kept.
    """
    number, shard, slot = (free_name(docs, name) for name in ("row_id", "shard", "slot"))
    rows = saved(docs)
    placed = assign_shards(rows, shards, key, text).select(
        F.col("row_id").alias(number), F.col("shard").alias(shard), F.col("slot").alias(slot))
    (rows.withColumn(number, F.monotonically_increasing_id()).join(placed, number).drop(number)
     .hint("rebalance", shard).sortWithinPartitions(shard, slot).drop(slot).write.partitionBy(shard).parquet(target))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen training shards of nearly equal bytes over all documents."""
    placed = assign_shards(read_table(spark, tables, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
