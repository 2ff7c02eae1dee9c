"""Day-by-day merges into current and history tables without a table format.

A merged table is stored as versions ``as_of=<day>``.  Merging day ``d``
reads the newest version before ``d``, combines it with the day's rows and
overwrites version ``d`` alone (dynamic partition overwrite), so rerunning a
day is idempotent and never touches other versions.  Days are merged in
order; each version is a complete table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.operators.latest import latest_by
from dropload.session import path_exists


def previous_version(spark: SparkSession, target: str, day: str, schema: str) -> DataFrame:
    """The newest version of ``target`` before ``day`` (an empty table when there is none)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(schema + ", as_of date").parquet(target).filter(F.col("as_of") < F.lit(day).cast("date"))
    top = versions.agg(F.max("as_of")).first()[0]
    if top is None:
        return spark.createDataFrame([], schema)
    return versions.filter(F.col("as_of") == F.lit(top)).drop("as_of")


def write_version(df: DataFrame, target: str, day: str) -> None:
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.withColumn("as_of", F.lit(day).cast("date")).write.mode("overwrite").partitionBy("as_of").parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def read_version(spark: SparkSession, target: str, schema: str, day: str | None = None) -> DataFrame:
    """Version ``day`` of a merged table, or its newest version (empty before the first merge)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", as_of date").parquet(target)
    if day is None:
        day = df.agg(F.max("as_of")).first()[0]
    return df.filter(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")


def merge_latest(current: DataFrame, incoming: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Upsert: per key, the row that comes first by ``order`` among current and incoming rows."""
    return latest_by(current.unionByName(incoming), keys, order)


def same_values(cols: list[str], left: str, right: str) -> Column:
    """Null-safe equality of ``cols`` between two aliased sides."""
    eq = None
    for c in cols:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        eq = e if eq is None else eq & e
    return eq


def scd_merge(history: DataFrame, incoming: DataFrame, keys: list[str], tracked: list[str], day: str) -> DataFrame:
    """Merge one day into a validity-dated history.

    ``history`` has keys, valid_from, valid_to, is_current and ``tracked``;
    ``incoming`` one row per key for ``day``.  A key whose tracked values
    changed (or that is new) closes its open version at ``day`` and opens a
    new one; unchanged keys keep their open version.
    """
    d = F.lit(day).cast("date")
    open_ = history.filter(F.col("is_current")).alias("o")
    inc = incoming.select(*keys, *tracked).alias("i")
    cond = [F.col(f"i.{k}") == F.col(f"o.{k}") for k in keys]
    j = inc.join(open_, cond, "left")
    changed = F.col(f"o.{keys[0]}").isNull() | ~same_values(tracked, "i", "o")
    opened = j.filter(changed).select(
        *[F.col(f"i.{k}").alias(k) for k in keys], d.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"i.{c}").alias(c) for c in tracked],
    )
    closing = j.filter(changed & F.col(f"o.{keys[0]}").isNotNull()).select(*[F.col(f"i.{k}").alias(k) for k in keys])
    h = history.alias("h")
    hit = closing.withColumn("_close", F.lit(True)).alias("c")
    marked = h.join(hit, [F.col(f"h.{k}") == F.col(f"c.{k}") for k in keys], "left").select("h.*", "c._close")
    is_closed = F.col("is_current") & F.coalesce(F.col("_close"), F.lit(False))
    kept = marked.select(
        *keys, "valid_from",
        F.when(is_closed, d).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(is_closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        *tracked,
    )
    return kept.unionByName(opened)


def run_latest_merge(incoming: DataFrame, target: str, day: str, keys: list[str], order: list[Column],
                     schema: str) -> DataFrame:
    """Merge ``incoming`` (the day's rows, columns as in ``schema``) into version ``day`` of ``target``."""
    spark = incoming.sparkSession
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    merged = merge_latest(previous_version(spark, target, day, schema), incoming.select(*cols), keys, order)
    write_version(merged, target, day)
    return read_version(spark, target, schema, day)


def validity_history(daily: DataFrame, keys: list[str], tracked: list[str], day: str = "load_date") -> DataFrame:
    """Validity-dated versions from one row per key and day.

    Walking each key's days in order, a day whose tracked values differ from
    the previous day's (two nulls are equal) opens a version; ``valid_to`` is
    the next version's ``valid_from``.  The windows see at most one row per
    key and day, so a frequently delivered key stays small.
    """
    from pyspark.sql import Window

    by_day = Window.partitionBy(*keys).orderBy(day)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_day))
        same = eq if same is None else same & eq
    first = F.lag(day).over(by_day).isNull()
    starts = daily.withColumn("_new", F.when(first, True).otherwise(~same)).filter("_new")
    starts = starts.select(*keys, F.col(day).alias("valid_from"), *tracked)
    nxt = Window.partitionBy(*keys).orderBy("valid_from")
    out = starts.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return out.select(*keys, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *tracked)
