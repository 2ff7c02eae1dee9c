"""The drop area as a DataFrame: one row per delivered file and load day.

A delivery table has the columns ``rel_path`` (path from the drop root, with a
leading '/'), ``load_date``, ``modified``, ``length`` (size the listing
reported) and ``content`` (the bytes).  It can come from a Parquet table of
deliveries or from a live folder (:func:`read_drop_folder`).

The listing may hold the same (rel_path, load_date) more than once; such rows
are copies.  Removing them must not shuffle payloads: at scale the payloads are
the data.  :func:`distinct_payloads` finds the surplus copies from a key-only
scan and drops them with a broadcast anti join when their number is proven
small, falling back to a shuffle only beyond that bound.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.functions.paths import glob_to_regex, literal_prefix
from dropload.operators.lookup import MAX_BROADCAST_ROWS
from dropload.session import load_table
from dropload.sources.listing import list_folder, with_content

KEYS = ["rel_path", "load_date"]
_SRC = ["_src_file", "_src_row"]
_DAYS_CONF = "spark.dropload.loadDates"


@contextmanager
def load_days(spark: SparkSession, days):
    """Restrict every delivery read inside the block to the given load days.

    The restriction is a ``load_date IN (...)`` filter on the scan, which
    Parquet receives as a pushed filter (and a partitioned drop table prunes).
    """
    prev = spark.conf.get(_DAYS_CONF, None)
    spark.conf.set(_DAYS_CONF, ",".join(str(d) for d in days))
    try:
        yield
    finally:
        if prev is None:
            spark.conf.unset(_DAYS_CONF)
        else:
            spark.conf.set(_DAYS_CONF, prev)


def scoped(spark: SparkSession, drop: DataFrame) -> DataFrame:
    days = spark.conf.get(_DAYS_CONF, None)
    if not days:
        return drop
    return drop.filter(F.col("load_date").isin([F.lit(d).cast("date") for d in days.split(",")]))


def delivery_days(spark: SparkSession, tables: str) -> list[date]:
    """The load days that a job over ``tables`` answers for: those set with :func:`load_days`, or all in the delivery table."""
    days = spark.conf.get(_DAYS_CONF, None)
    if days:
        return [date.fromisoformat(d) for d in days.split(",")]
    return [r[0] for r in load_table(spark, tables, "drop_files").select("load_date").distinct().collect()]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet delivery table, tagging each row with its physical position.

    The tag (file and row index) lets later steps tell copies of a listing row
    apart without comparing payloads.
    """
    df = scoped(spark, spark.read.parquet(path))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def read_drop_folder(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Read a live drop folder as a delivery table, leaving out no file.

    rel_path is the path below ``root`` with a leading '/'; load_date defaults
    to the file's modification day.  Each path occurs once, so no copies exist.
    """
    listed = list_folder(spark, root)
    day = F.lit(load_date).cast("date") if load_date else F.to_date("modified")
    files = listed.select(
        "rel_path", day.alias("load_date"), F.col("modified").cast("timestamp_ntz").alias("modified"), F.col("bytes").alias("length"))
    return with_content(files, root)


def select_glob(drop: DataFrame, pattern: str) -> DataFrame:
    """Files whose rel_path matches a drop-area glob.

    The glob's literal head is applied as ``startswith`` so that Parquet can
    skip row groups; the exact match follows as a regex.
    """
    head = literal_prefix(pattern)
    return drop.filter(F.col("rel_path").startswith(head) & F.col("rel_path").rlike(glob_to_regex(pattern)))


def select_suffix(drop: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Files under ``folder`` whose name ends in ``suffix``, ignoring case."""
    return drop.filter(F.col("rel_path").startswith(folder) & F.lower(F.col("rel_path")).endswith(suffix.lower()))


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per (rel_path, load_date) for metadata-only projections.

    Rows here are small (no payload), so a plain shuffle de-duplication is used.
    """
    cols = [c for c in files.columns if c not in _SRC]
    return files.select(*cols).dropDuplicates(KEYS)


def distinct_payloads(files: DataFrame, max_copies: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per (rel_path, load_date), keeping payloads where they are.

    Copies are found on a key-only projection; when their number is within
    ``max_copies`` they are removed by a broadcast anti join on the physical
    row tag, so payload bytes never cross the network.  Otherwise (or for
    inputs without the tag) a shuffle de-duplication is used.
    """
    if not all(c in files.columns for c in _SRC):
        return files.dropDuplicates(KEYS)
    keys = files.select(*KEYS, *_SRC)
    order = Window.partitionBy(*KEYS).orderBy(*_SRC)
    surplus = keys.withColumn("_copy", F.row_number().over(order)).filter("_copy > 1").select(*_SRC)
    n = surplus.limit(max_copies + 1).count()
    if n == 0:
        kept = files
    elif n <= max_copies:
        kept = files.join(F.broadcast(surplus), _SRC, "left_anti")
    else:
        kept = files.dropDuplicates(KEYS)
    return kept.drop(*_SRC)


# Inputs estimated above this size are never re-spread: they already come in
# enough split-sized partitions, and hashing them would move their payloads.
SPREAD_MAX_BYTES = 2 * 1024 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a scan: the files' size, pruned to the read columns)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(files: DataFrame, min_partitions: int | None = None, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Spread a small input over all cores before an expensive decode.

    Only when the scan yields fewer partitions than there are cores *and* is
    estimated at most ``max_bytes``: then hashing it by file key is cheap and
    deterministic.  Larger scans keep their own partitioning; no shuffle is added.
    """
    spark = files.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= want or estimated_bytes(files) > max_bytes:
        return files
    return files.repartition(want, *KEYS)


def deliveries(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    where=None,
    decode: bool = True,
) -> DataFrame:
    """Distinct deliveries matching ``pattern`` (a glob) and/or ``where`` (a Column).

    With ``decode`` the result is spread for an executor-side decode step.
    """
    drop = read_deliveries(spark, path)
    if pattern is not None:
        drop = select_glob(drop, pattern)
    if where is not None:
        drop = drop.filter(where)
    if decode:
        drop = spread(drop)
    return distinct_payloads(drop)
